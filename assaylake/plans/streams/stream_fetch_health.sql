-- uses: all_responses
SELECT kind, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, count(*) AS responses,
       count(*) FILTER (status = 'ok') AS ok, count(*) FILTER (status = 'not_found') AS not_found,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (attempts > 1) AS retried,
       failed / responses AS failure_rate
FROM all_responses
GROUP BY kind, fetch_day
