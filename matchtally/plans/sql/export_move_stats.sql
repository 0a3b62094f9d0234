-- Data lines of the move export for the latest aggregate day.
WITH d AS (SELECT CAST(max(CAST(time AS DATE)) AS TIMESTAMPTZ) AS t FROM aggregate_records)
SELECT namespace, row_number() OVER (PARTITION BY namespace ORDER BY first_picked + second_picked DESC,
        pokemon ASC NULLS FIRST, move1 ASC NULLS FIRST, move2 ASC NULLS FIRST, first_picked, first_picked_win,
        second_picked, second_picked_win, match_total) AS line,
    pokemon, move1, move2, CAST(time AS DATE) AS date, first_picked, first_picked_win, second_picked,
    second_picked_win, match_total
FROM aggregate_records, d WHERE time = d.t AND measure_name = 'aggregate_by_pokemon_move'
