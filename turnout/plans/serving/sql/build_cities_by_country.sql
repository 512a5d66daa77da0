SELECT DISTINCT country, city FROM (${archive_facts}) WHERE country <> '' AND city <> ''
