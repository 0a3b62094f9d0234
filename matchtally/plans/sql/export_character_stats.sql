-- Data lines of the character export for the latest aggregate day.
WITH d AS (SELECT CAST(max(CAST(time AS DATE)) AS TIMESTAMPTZ) AS t FROM aggregate_records)
SELECT namespace, row_number() OVER (PARTITION BY namespace ORDER BY first_picked + second_picked + banned DESC,
        pokemon ASC NULLS FIRST, first_picked, first_picked_win, second_picked, second_picked_win, first_banned,
        first_banned_win, second_banned, second_banned_win, banned, match_total) AS line,
    pokemon, CAST(time AS DATE) AS date, first_picked, first_picked_win, second_picked, second_picked_win,
    first_banned, first_banned_win, second_banned, second_banned_win, banned, match_total
FROM aggregate_records, d WHERE time = d.t AND measure_name = 'aggregate_by_pokemon'
