SELECT country FROM stored_cities
UNION
SELECT country FROM (${build_cities_by_country})
