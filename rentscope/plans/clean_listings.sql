-- The cleaning of staging_listings stated in DuckDB SQL, one CTE per step.
-- It is an independent statement of the rules, used to test the Spark jobs.
-- Text comparisons ignore case and trailing spaces: lower(rtrim(x, ' ')).
-- Medians of cents are rounded half up with floor(m + 0.5); dollar amounts
-- use integer arithmetic so that halves round exactly.
WITH
load_listings AS (
    SELECT id, link, address, title,
           trim(replace(district, chr(160), ' '), ' ') AS city,
           trim(replace(neighborhood, chr(160), ' '), ' ') AS neighborhood,
           TRY_CAST(price AS DECIMAL(18,2)) AS price,
           currency,
           TRY_CAST(expenses AS DECIMAL(18,2)) AS expenses,
           TRY_CAST(round(surface_m2, 2) AS DECIMAL(18,2)) AS area_m2,
           bedrooms, rooms
    FROM staging_listings
),
fold_accents AS (
    SELECT id, link, address,
           translate(title, 'áéíóúÁÉÍÓÚ' || chr(160), 'aeiouaeiou ') AS title,
           translate(city, 'áéíóúÁÉÍÓÚ' || chr(160), 'aeiouaeiou ') AS city,
           translate(neighborhood, 'áéíóúÁÉÍÓÚ' || chr(160), 'aeiouaeiou ') AS neighborhood,
           price, currency, expenses, area_m2, bedrooms, rooms
    FROM load_listings
),
geo_rules AS (
    -- Both rules read the folded (city, neighborhood) pair as it was.
    SELECT *,
           CASE
               WHEN lower(rtrim(city, ' ')) = 'almagro'
                    AND lower(rtrim(neighborhood, ' ')) = 'almagro norte' THEN 'Almagro'
               WHEN lower(rtrim(city, ' ')) = 'centro'
                    AND lower(rtrim(neighborhood, ' ')) = 'microcentro' THEN 'Microcentro'
               WHEN lower(rtrim(city, ' ')) IN (
                    'almagro', 'barrio norte', 'belgrano', 'caballito', 'flores', 'nuñez',
                    'palermo', 'villa devoto', 'villa urquiza', 'acassuso', 'beccar', 'boulogne',
                    'countries y barrios cerrados en san isidro', 'castelar', 'haedo',
                    'ciudadela', 'florida', 'la lucila', 'olivos', 'villa martelli', 'munro',
                    'countries y barrios cerrados en vicente lopez', 'jose leon suarez',
                    'san andres', 'villa ballester') THEN city
               WHEN lower(rtrim(city, ' ')) = 'la matanza' THEN 'La Matanza'
               WHEN lower(rtrim(city, ' ')) = 'llavallol' THEN 'Llavallol'
               WHEN lower(rtrim(city, ' ')) = 'remedios de escalada' THEN 'Remedios De Escalada'
               WHEN lower(rtrim(city, ' ')) = 'wilde' THEN 'Wilde'
               WHEN lower(rtrim(city, ' ')) LIKE 'mart%nez' THEN 'Martinez'
               WHEN lower(rtrim(city, ' ')) = 'buenos aires'
                    AND lower(rtrim(neighborhood, ' ')) IN ('avellaneda', 'san isidro') THEN NULL
               ELSE neighborhood
           END AS new_neighborhood,
           CASE
               WHEN lower(rtrim(city, ' ')) LIKE 'partido de %'
                    THEN regexp_replace(city, 'partido de ', '', 'gi')
               WHEN lower(rtrim(city, ' ')) IN (
                    'almagro', 'barrio norte', 'belgrano', 'caballito', 'flores', 'nunez',
                    'palermo', 'villa devoto', 'villa urquiza', 'centro') THEN 'Capital Federal'
               WHEN lower(rtrim(city, ' ')) IN (
                    'acassuso', 'beccar', 'boulogne', 'martinez',
                    'countries y barrios cerrados en san isidro')
                    OR (lower(rtrim(city, ' ')) = 'buenos aires'
                        AND lower(rtrim(neighborhood, ' ')) = 'san isidro') THEN 'San Isidro'
               WHEN lower(rtrim(city, ' ')) IN ('castelar', 'haedo') THEN 'Moron'
               WHEN lower(rtrim(city, ' ')) = 'ciudadela' THEN 'Tres de Febrero'
               WHEN lower(rtrim(city, ' ')) IN (
                    'florida', 'la lucila', 'olivos', 'villa martelli', 'munro',
                    'countries y barrios cerrados en vicente lopez') THEN 'Vicente Lopez'
               WHEN lower(rtrim(city, ' ')) IN ('jose leon suarez', 'san andres', 'villa ballester')
                    THEN 'General San Martin'
               WHEN lower(rtrim(city, ' ')) = 'la matanza' THEN 'Ramos Mejia'
               WHEN lower(rtrim(city, ' ')) = 'llavallol' THEN 'Lomas de Zamora'
               WHEN lower(rtrim(city, ' ')) = 'remedios de escalada' THEN 'Lanus'
               WHEN lower(rtrim(city, ' ')) = 'nuñez' THEN 'Capital Federal'
               WHEN lower(rtrim(city, ' ')) = 'wilde'
                    OR (lower(rtrim(city, ' ')) = 'buenos aires'
                        AND lower(rtrim(neighborhood, ' ')) = 'avellaneda') THEN 'Avellaneda'
               ELSE city
           END AS new_city
    FROM fold_accents
),
standardize_neighborhood AS (
    SELECT id, link, address, title, city, new_neighborhood AS neighborhood,
           price, currency, expenses, area_m2, bedrooms, rooms
    FROM geo_rules
),
standardize_city AS (
    SELECT id, link, address, title, new_city AS city, neighborhood,
           price, currency, expenses, area_m2, bedrooms, rooms
    FROM geo_rules
),
standardize_geography AS (
    SELECT id, link, address, title, new_city AS city, new_neighborhood AS neighborhood,
           price, currency, expenses, area_m2, bedrooms, rooms
    FROM geo_rules
),
relabelled AS (
    SELECT id, link, address, title, city, neighborhood, price,
           CASE WHEN lower(rtrim(currency, ' ')) = 'usd'
                     AND (price > 390000 OR (price > 65000 AND lower(title) LIKE '%alquiler%'))
                THEN '$' ELSE currency END AS currency,
           expenses, area_m2, bedrooms, rooms
    FROM standardize_geography
    WHERE price IS NOT NULL
),
repair_prices AS (
    SELECT id, link, address, title, city, neighborhood, price, currency,
           CASE WHEN id = 14122968 THEN NULL ELSE expenses END AS expenses,
           CASE WHEN area_m2 < 14 THEN NULL ELSE area_m2 END AS area_m2,
           bedrooms, rooms
    FROM relabelled
    WHERE NOT coalesce(lower(rtrim(currency, ' ')) = 'usd' AND price > 30000, false)
),
rejected_listings AS (
    SELECT id, link, address, title, city, neighborhood, price, currency, expenses, area_m2,
           bedrooms, rooms, 'no_price' AS reason
    FROM standardize_geography WHERE price IS NULL
    UNION ALL
    SELECT id, link, address, title, city, neighborhood, price, currency, expenses, area_m2,
           bedrooms, rooms, 'sale_price' AS reason
    FROM relabelled
    WHERE coalesce(lower(rtrim(currency, ' ')) = 'usd' AND price > 30000, false)
),
dedup_ranked AS (
    SELECT *,
           lower(rtrim(title, ' ')) AS title_key, lower(rtrim(address, ' ')) AS address_key,
           lower(rtrim(city, ' ')) AS city_key,
           count(*) OVER w AS n_rows,
           row_number() OVER (w ORDER BY id NULLS FIRST, link NULLS FIRST, address NULLS FIRST,
                                title NULLS FIRST, city NULLS FIRST, neighborhood NULLS FIRST,
                                price NULLS FIRST, currency NULLS FIRST, expenses NULLS FIRST,
                                area_m2 NULLS FIRST, bedrooms NULLS FIRST, rooms NULLS FIRST) AS rn
    FROM repair_prices
    WINDOW w AS (PARTITION BY lower(rtrim(title, ' ')), lower(rtrim(address, ' ')),
                              lower(rtrim(city, ' ')), bedrooms)
),
dedup_listings AS (
    SELECT id, link, address, title, city, neighborhood, price, currency, expenses, area_m2,
           bedrooms, rooms
    FROM dedup_ranked WHERE rn = 1
),
duplicate_listing_groups AS (
    SELECT title_key, address_key, city_key, bedrooms, n_rows, id AS kept_id
    FROM dedup_ranked WHERE rn = 1 AND n_rows > 1
),
geo_keyed AS (
    SELECT *, lower(rtrim(city, ' ')) AS city_key,
           lower(rtrim(neighborhood, ' ')) AS neighborhood_key
    FROM dedup_listings
),
geo_neigh AS (
    SELECT city_key, neighborhood_key,
           floor(median(CAST(area_m2 * 100 AS BIGINT)) + 0.5) AS area_c,
           floor(median(CAST(expenses * 100 AS BIGINT)) + 0.5) AS exp_c
    FROM geo_keyed GROUP BY city_key, neighborhood_key
),
geo_city AS (
    SELECT city_key,
           floor(median(CAST(area_m2 * 100 AS BIGINT)) + 0.5) AS area_c,
           floor(median(CAST(expenses * 100 AS BIGINT)) + 0.5) AS exp_c
    FROM geo_keyed GROUP BY city_key
),
geo_medians AS (
    SELECT n.city_key, n.neighborhood_key,
           CAST(n.area_c / 100 AS DECIMAL(18,2)) AS m_area_neigh,
           CAST(c.area_c / 100 AS DECIMAL(18,2)) AS m_area_city,
           CAST(n.exp_c / 100 AS DECIMAL(18,2)) AS m_exp_neigh,
           CAST(c.exp_c / 100 AS DECIMAL(18,2)) AS m_exp_city
    FROM geo_neigh n LEFT JOIN geo_city c ON n.city_key IS NOT DISTINCT FROM c.city_key
),
impute_by_geography AS (
    SELECT d.id, d.link, d.address, d.title, d.city, d.neighborhood, d.price, d.currency,
           coalesce(d.expenses, m.m_exp_neigh, m.m_exp_city) AS expenses,
           coalesce(d.area_m2, m.m_area_neigh, m.m_area_city) AS area_m2,
           d.bedrooms, d.rooms
    FROM geo_keyed d
    LEFT JOIN geo_medians m
        ON d.city_key = m.city_key AND d.neighborhood_key IS NOT DISTINCT FROM m.neighborhood_key
),
area_binned AS (
    SELECT *, CAST((CAST(area_m2 * 100 AS BIGINT) + 500) // 1000 * 10 AS DECIMAL(18,2)) AS area_bin
    FROM impute_by_geography
),
area_bin_medians AS (
    SELECT area_bin, CAST(median(rooms) AS DOUBLE) AS m_rooms,
           CAST(median(bedrooms) AS DOUBLE) AS m_bedrooms
    FROM area_binned WHERE area_m2 IS NOT NULL GROUP BY area_bin
),
impute_by_area_bin AS (
    SELECT g.id, g.link, g.address, g.title, g.city, g.neighborhood, g.price, g.currency,
           g.expenses, g.area_m2,
           coalesce(g.bedrooms, CAST(floor(b.m_bedrooms) AS INTEGER)) AS bedrooms,
           coalesce(g.rooms, CAST(floor(b.m_rooms) AS INTEGER)) AS rooms
    FROM area_binned g LEFT JOIN area_bin_medians b ON g.area_bin = b.area_bin
),
convert_to_usd AS (
    SELECT id, link, address, title, city, neighborhood,
           CASE WHEN lower(rtrim(currency, ' ')) = '$'
                THEN CAST((2 * CAST(price * 100 AS BIGINT) + 141000) // 282000 AS DECIMAL(18,2))
                ELSE price END AS price,
           CASE WHEN lower(rtrim(currency, ' ')) IN ('$', 'usd') THEN 'USD'
                ELSE currency END AS currency,
           CAST(((2 * CAST(expenses * 100 AS BIGINT) + 1410) // 2820) / 100 AS DECIMAL(18,2))
               AS expenses,
           area_m2, bedrooms, rooms
    FROM impute_by_area_bin
),
assign_state AS (
    SELECT *, CASE WHEN lower(rtrim(city, ' ')) = 'capital federal' THEN 'Capital Federal'
                   ELSE 'Gran Buenos Aires' END AS state
    FROM convert_to_usd
),
assign_comuna AS (
    SELECT *,
           CASE WHEN lower(rtrim(city, ' ')) = 'capital federal' THEN
               CASE
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('retiro', 'san nicolas', 'puerto madero',
                        'san telmo', 'montserrat', 'constitucion', 'microcentro') THEN 'Comuna 1'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('recoleta') THEN 'Comuna 2'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('balvanera', 'san cristobal') THEN 'Comuna 3'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('la boca', 'barracas', 'parque patricios',
                        'nueva pompeya') THEN 'Comuna 4'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('almagro', 'boedo') THEN 'Comuna 5'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('caballito') THEN 'Comuna 6'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('flores', 'parque chacabuco') THEN 'Comuna 7'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('villa soldati', 'villa riachuelo',
                        'villa lugano') THEN 'Comuna 8'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('liniers', 'mataderos',
                        'parque avellaneda') THEN 'Comuna 9'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('villa real', 'monte castro', 'versalles',
                        'floresta', 'velez sarsfield', 'villa luro') THEN 'Comuna 10'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('villa general mitre', 'villa devoto',
                        'villa del parque', 'villa santa rita') THEN 'Comuna 11'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('coghlan', 'saavedra', 'villa urquiza',
                        'villa pueyrredon') THEN 'Comuna 12'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('belgrano', 'nunez', 'colegiales')
                        THEN 'Comuna 13'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('palermo') THEN 'Comuna 14'
                   WHEN lower(rtrim(neighborhood, ' ')) IN ('chacarita', 'villa crespo', 'la paternal',
                        'villa ortuzar', 'agronomia', 'parque chas') THEN 'Comuna 15'
               END
           END AS comuna
    FROM assign_state
),
override_by_address AS (
    SELECT id, link, address, title, city,
           CASE WHEN lower(rtrim(city, ' ')) = 'capital federal'
                     AND lower(rtrim(neighborhood, ' ')) = 'centro' THEN
               CASE
                   WHEN lower(address) LIKE '%corrientes 1800%' THEN 'San Nicolas'
                   WHEN lower(address) LIKE '%j m moreno 700%' THEN 'Caballito'
                   WHEN lower(address) LIKE '%sarmiento 938%' THEN 'San Nicolas'
                   WHEN lower(address) LIKE '%larrea 1300%' THEN 'Recoleta'
                   WHEN lower(address) LIKE '%lavalle 1500%' THEN 'San Nicolas'
                   WHEN lower(address) LIKE '%corrientes 745%' THEN 'San Nicolas'
                   ELSE neighborhood
               END
           ELSE neighborhood END AS neighborhood,
           price, currency, expenses, area_m2, bedrooms, rooms, state, comuna
    FROM assign_comuna
),
clean_listings AS (
    SELECT * FROM override_by_address
),
dollar_rows AS (
    SELECT *, CASE WHEN state = 'Capital Federal' THEN comuna ELSE city END AS zone,
           CASE WHEN price IS NOT NULL AND area_m2 > 0
                THEN CAST(price AS DOUBLE) / CAST(area_m2 AS DOUBLE) END AS ratio
    FROM clean_listings WHERE currency = 'USD'
),
fit_rows AS (
    SELECT *, CAST(area_m2 AS DOUBLE) AS x, CAST(price AS DOUBLE) AS y
    FROM dollar_rows WHERE price IS NOT NULL AND area_m2 IS NOT NULL
)
