-- Data lines of the pair export for the latest aggregate day.
WITH d AS (SELECT CAST(max(CAST(time AS DATE)) AS TIMESTAMPTZ) AS t FROM aggregate_records)
SELECT namespace, row_number() OVER (PARTITION BY namespace ORDER BY pokemon ASC NULLS FIRST, pokemon2 ASC NULLS FIRST,
        ally_win_total, ally_match_total, enemy_win_total, enemy_match_total) AS line,
    pokemon, pokemon2, CAST(time AS DATE) AS date, ally_win_total, ally_match_total, enemy_win_total, enemy_match_total
FROM aggregate_records, d WHERE time = d.t AND measure_name = 'aggregate_by_pokemon_combination'
