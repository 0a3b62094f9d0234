"""CSV export of the stored daily aggregates for the dashboard.

For one day, every namespace with any aggregate row that day gets one file per
aggregate kind at ``<namespace>/<kind>/<YYYY-MM-DD>.csv``: a header of the
kind's labels, then its rows in the kind's order. Files use the common CSV
dialect: comma, CRLF line ends, quotes only around fields holding a comma,
quote or line break, inner quotes doubled, NULL as an empty field.

Lines are formatted by built-in string expressions, so the bytes do not depend
on a CSV library. All namespaces are written by one job: rows are hash
partitioned by namespace, sorted within partitions, and written with
``partitionBy``; each namespace's single part file is then moved to its final
name. One file per namespace and day is the format the dashboard reads; its
size is bounded by the day's key space (characters, move pairs, character
pairs), not by the number of reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchtally.config import AGG_CHARACTER, AGG_MOVE, AGG_PAIR
from matchtally.functions.columns import as_date, as_timestamp


@dataclass(frozen=True)
class ExportSpec:
    """One exported aggregate: its kind, data columns and row order."""

    name: str
    columns: tuple[str, ...]

    def order(self) -> list[Column]:
        c = F.col
        if self.name == AGG_CHARACTER:
            weight = c("first_picked") + c("second_picked") + c("banned")
            keys = [weight.desc(), c("pokemon").asc_nulls_first()]
        elif self.name == AGG_MOVE:
            weight = c("first_picked") + c("second_picked")
            keys = [weight.desc(), c("pokemon").asc_nulls_first(), c("move1").asc_nulls_first(),
                    c("move2").asc_nulls_first()]
        else:
            keys = [c("pokemon").asc_nulls_first(), c("pokemon2").asc_nulls_first()]
        # Remaining columns make the order total, so reruns write identical files.
        return keys + [c(x).asc_nulls_first() for x in self.columns if x not in ("pokemon", "pokemon2", "move1",
                                                                                 "move2", "date")]


# Data columns of each export, in file order.
SPECS = {
    AGG_CHARACTER: ExportSpec(AGG_CHARACTER, (
        "pokemon", "date", "first_picked", "first_picked_win", "second_picked", "second_picked_win",
        "first_banned", "first_banned_win", "second_banned", "second_banned_win", "banned", "match_total")),
    AGG_MOVE: ExportSpec(AGG_MOVE, (
        "pokemon", "move1", "move2", "date", "first_picked", "first_picked_win", "second_picked",
        "second_picked_win", "match_total")),
    AGG_PAIR: ExportSpec(AGG_PAIR, (
        "pokemon", "pokemon2", "date", "ally_win_total", "ally_match_total", "enemy_win_total",
        "enemy_match_total")),
}


def csv_field(value: Column) -> Column:
    """One CSV field: empty for NULL, quoted with doubled quotes when needed."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def csv_line(columns: list[Column]) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in columns])


def csv_text_line(values: list[str | None]) -> str:
    """The same formatting for a line built on the Spark driver (the header)."""
    out = []
    for v in values:
        if v is None:
            out.append("")
        elif any(ch in v for ch in ',"\r\n'):
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(v)
    return ",".join(out)


def day_rows(aggregates: DataFrame, day) -> DataFrame:
    """Aggregate rows stamped exactly at the day's midnight."""
    return aggregates.where(F.col("time") == as_timestamp(as_date(day)))


def active_namespaces(aggregates: DataFrame, day) -> DataFrame:
    """Namespaces with any aggregate row, of any kind, at the day's midnight."""
    return day_rows(aggregates, day).select("namespace").distinct()


def export_rows(aggregates: DataFrame, spec: ExportSpec, day) -> DataFrame:
    """The rows of one kind for one day with their 1-based line number per namespace."""
    rows = day_rows(aggregates, day).where(F.col("measure_name") == spec.name)
    rows = rows.withColumn("date", F.to_date("time"))
    w = Window.partitionBy("namespace").orderBy(*spec.order())
    numbered = rows.withColumn("line", F.row_number().over(w).cast("long"))
    return numbered.select("namespace", "line", *spec.columns)


def header_labels(export_columns: DataFrame, spec: ExportSpec) -> list[str]:
    """Header labels of one export, in position order, from the layout table."""
    rows = (
        export_columns.where(F.col("spec_name") == spec.name)
        .select("position", "label").distinct().orderBy("position").collect()
    )
    return [r["label"] for r in rows]


def write_export(
    spark: SparkSession,
    rows: DataFrame,
    namespaces: list[str],
    header: list[str],
    spec: ExportSpec,
    day,
    out_root: str,
    stage_root: str,
) -> list[str]:
    """Write one CSV per namespace (header-only where it has no rows); return the file paths."""
    if not namespaces:
        return []
    index = spark.createDataFrame([(i, ns) for i, ns in enumerate(namespaces)], "ns_idx int, namespace string")
    data = rows.join(F.broadcast(index), "namespace").select(
        "ns_idx", "line", csv_line([F.col(c) for c in spec.columns]).alias("value")
    )
    head = index.select("ns_idx", F.lit(0).cast("long").alias("line"), F.lit(csv_text_line(header)).alias("value"))
    lines = data.unionByName(head).repartition("ns_idx").sortWithinPartitions("ns_idx", "line")
    stage = f"{stage_root}/{spec.name}"
    lines.select("ns_idx", "value").write.mode("overwrite").option("lineSep", "\r\n").partitionBy("ns_idx").text(stage)
    date_text = as_date(day).isoformat()
    targets = []
    for i, ns in enumerate(namespaces):
        target = f"{out_root.rstrip('/')}/{ns}/{spec.name}/{date_text}.csv"
        _move_single_part(spark, f"{stage}/ns_idx={i}", target)
        targets.append(target)
    return targets


def _move_single_part(spark: SparkSession, folder: str, target: str) -> None:
    """Move the one part file Spark wrote under ``folder`` to ``target``, replacing it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(folder)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    dst = jvm.org.apache.hadoop.fs.Path(target)
    dst_fs = dst.getFileSystem(conf)
    dst_fs.mkdirs(dst.getParent())
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], dst_fs, dst, True, True, conf)


def manifest(aggregates: DataFrame, day) -> DataFrame:
    """Per active namespace and export kind: the file path and its data line count."""
    rows = day_rows(aggregates, day)
    active = rows.select("namespace").distinct()
    kinds = active.select("namespace", F.explode(F.array(*[F.lit(k) for k in SPECS])).alias("spec_name"))
    counts = rows.groupBy("namespace", F.col("measure_name").alias("spec_name")).agg(
        F.count(F.lit(1)).alias("data_lines")
    )
    out = kinds.join(counts, ["namespace", "spec_name"], "left")
    date_text = as_date(day).isoformat()
    path = F.concat(F.col("namespace"), F.lit("/"), F.col("spec_name"), F.lit(f"/{date_text}.csv"))
    return out.select("namespace", "spec_name", path.alias("path"),
                      F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"))


SPEC_ORDER = (AGG_CHARACTER, AGG_MOVE, AGG_PAIR)
