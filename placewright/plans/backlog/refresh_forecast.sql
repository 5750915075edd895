WITH calendar AS (SELECT DATE '2025-03-01' + ahead::INTEGER AS due_date FROM range(30) AS numbers(ahead)),
counted AS (
    SELECT
        due_date,
        count(location_hash) AS due,
        count(location_hash) FILTER (enrichment_enabled IS NOT TRUE) AS disabled
    FROM calendar
    LEFT JOIN (SELECT * FROM ref_location WHERE last_update_dttm IS NOT NULL)
        ON due_date = greatest(last_update_dttm::DATE + 30, DATE '2025-03-01')
    GROUP BY due_date
)
SELECT *, (sum(due) OVER (ORDER BY due_date))::BIGINT AS due_so_far FROM counted
