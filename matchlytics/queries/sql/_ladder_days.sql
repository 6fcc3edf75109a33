SELECT *, dense_rank() OVER (ORDER BY "day") AS day_number
FROM (SELECT *, make_timestamp(epoch_us(regDate))::DATE AS "day" FROM summoners)
