SELECT check_name, severity, count(*) AS issue_count FROM dq_issues GROUP BY ALL
