WITH facts AS (${log_facts}),
writes AS (${offered_rows})
${first_writes}
