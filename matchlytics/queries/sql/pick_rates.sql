SELECT teamPosition, championId, "count", pick_rate FROM {{champion_rates}}
