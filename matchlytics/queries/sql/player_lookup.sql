SELECT puuid, name FROM {{latest_cohort}}
