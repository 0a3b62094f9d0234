SELECT * FROM origin_reports
QUALIFY row_number() OVER (
  PARTITION BY namespace, user_id, match_id, measure_name, time
  ORDER BY received_at, winner NULLS FIRST, pokemon NULLS FIRST, is_first_pick NULLS FIRST, move1 NULLS FIRST, move2 NULLS FIRST,
           banned_pokemon_0 NULLS FIRST, banned_pokemon_1 NULLS FIRST, banned_pokemon_2 NULLS FIRST, rate NULLS FIRST) = 1
