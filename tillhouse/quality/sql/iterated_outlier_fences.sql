WITH RECURSIVE trims (round_no, remaining, previous_count) AS (
    SELECT 1, list(revenue), NULL::BIGINT FROM $tidy_orders WHERE revenue IS NOT NULL HAVING count(*) > 0
    UNION ALL
    SELECT
        round_no + 1,
        [v FOR v IN remaining IF v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)],
        len(remaining)
    FROM (
        SELECT
            *,
            list_aggregate(remaining, 'quantile_cont', 0.25) AS q1,
            list_aggregate(remaining, 'quantile_cont', 0.75) AS q3
        FROM trims
        WHERE previous_count IS DISTINCT FROM len(remaining)
    )
)
SELECT
    round_no,
    len(remaining) AS value_count,
    list_aggregate(remaining, 'quantile_cont', 0.25) AS q1,
    list_aggregate(remaining, 'quantile_cont', 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence,
    len(remaining) - lead(len(remaining)) OVER (ORDER BY round_no) AS removed_count
FROM trims
QUALIFY removed_count IS NOT NULL
