WITH confirmed AS (
    SELECT uf, event_date, filename, regexp_extract(event_description, '\[(.*)\]', 1) AS office,
        CAST(COUNT(*) AS BIGINT) AS confirmed_votes
    FROM isolated_events
    WHERE lower(event_description) LIKE lower('Voto confirmado par%')
    GROUP BY uf, event_date, filename, office
),
computed AS (
    SELECT uf, event_date, filename, CAST(COUNT(*) AS BIGINT) AS computed_votes
    FROM isolated_events
    WHERE event_description = 'O voto do eleitor foi computado'
    GROUP BY uf, event_date, filename
)
SELECT coalesce(c.uf, v.uf) AS uf, coalesce(c.event_date, v.event_date) AS event_date,
    coalesce(c.filename, v.filename) AS filename, c.office,
    coalesce(v.computed_votes, 0) AS computed_votes,
    coalesce(c.confirmed_votes, 0) AS confirmed_votes,
    coalesce(v.computed_votes, 0) - coalesce(c.confirmed_votes, 0) AS confirmation_gap
FROM confirmed c
FULL OUTER JOIN computed v
    ON c.uf IS NOT DISTINCT FROM v.uf
    AND c.event_date IS NOT DISTINCT FROM v.event_date
    AND c.filename IS NOT DISTINCT FROM v.filename
