SELECT table_name, max(row_count) AS row_count, count(*)::INTEGER AS column_count,
       sum(nulls_before)::BIGINT AS nulls_before, sum(nulls_after)::BIGINT AS nulls_after
FROM null_profile
GROUP BY ALL
