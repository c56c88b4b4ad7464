"""Reference SQL (DuckDB) stating what the jobs return.

Each constant is one job's result over the landing tables registered as
views under their own names (``posting_docs``, ``search_pages``,
``label_map``, ...). The statements share one chain of common table
expressions, ``BASE``, that restates the listing, admission, parsing,
dimension and curation rules in plain SQL. The test suite runs both sides
on the same folder and compares them. DuckDB's regular expressions know
only ASCII ``\\s``, so whitespace is spelled out as a class.
"""

from __future__ import annotations

# Python's whitespace: ASCII controls, U+001C-U+001F, U+0085 and the
# Unicode separators.
WS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"

BASE = rf"""
pages_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at) AS rn FROM search_pages
  ) WHERE rn = 1 AND page >= 0
),
run_info AS (
  SELECT run_id,
         max(CASE WHEN page = 0 THEN search END) AS run_search,
         greatest(coalesce(max(CASE WHEN page = 0 THEN pages END), 1), 1) AS total
  FROM pages_d GROUP BY run_id HAVING bool_or(page = 0)
),
walked AS (
  SELECT d.run_id, d.page, d.items, r.run_search FROM (
    SELECT *, sum(CASE WHEN items IS NOT NULL AND len(items) > 0 THEN 1 ELSE 0 END)
              OVER (PARTITION BY run_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS good_upto
    FROM pages_d
  ) d JOIN run_info r USING (run_id)
  WHERE d.good_upto = d.page + 1 AND d.page < r.total
),
items AS (
  SELECT run_id, run_search AS search, page, item.id AS id, pos FROM (
    SELECT run_id, run_search, page, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos FROM walked
  )
),
listed AS (
  SELECT run_id, id, search, page, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) AS rn FROM items WHERE id IS NOT NULL
  ) WHERE rn = 1
),
details AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.*, row_number() OVER (PARTITION BY d.seq) AS rn FROM posting_docs d
    WHERE regexp_full_match(d.id, '[0-9]{{1,18}}') AND {{admitted}}
  ) WHERE rn = 1
),
firsts AS (
  SELECT CAST(id AS BIGINT) AS h_id, min(seq) AS first_seq, count(DISTINCT seq) AS copies,
         count(DISTINCT run_id) AS runs
  FROM details GROUP BY 1
),
first_docs AS (
  SELECT f.h_id, f.first_seq, d.run_id AS first_run, f.copies, f.runs, d.*
  FROM firsts f JOIN details d ON d.seq = f.first_seq
),
parsed0 AS (
  SELECT h_id, first_seq, first_run, landed_at, employer.alternate_url AS website, key_skills,
         nullif(trim(regexp_replace(name, '{WS}+', ' ', 'g')), '') AS title,
         nullif(trim(regexp_replace(
           CASE WHEN len(professional_roles) > 0 THEN professional_roles[1].name
                ELSE coalesce(nullif(specializations[1].profarea_name, ''), specializations[1].name) END,
           '{WS}+', ' ', 'g')), '') AS category,
         CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS publish_date,
         nullif(trim(regexp_replace(employer.name, '{WS}+', ' ', 'g')), '') AS company,
         coalesce(array_to_string(list_filter(
           list_transform(key_skills, lambda s: translate(lower(regexp_replace(s.name, '^{WS}+|{WS}+$', '', 'g')), '–—', '--')),
           lambda x: x IS NOT NULL AND x <> ''), ';'), '') AS skills,
         area.name AS area_name,
         string_split(area.name, ',') AS area_parts,
         salary."from" AS min_salary, salary."to" AS max_salary, salary.currency AS currency
  FROM first_docs
),
parsed AS (
  SELECT h_id, first_seq, first_run, landed_at, website, key_skills, title,
         coalesce(nullif(regexp_replace(regexp_replace(title, '\(.*?\)|\[.*?\]', '', 'g'), '^{WS}+|{WS}+$', '', 'g'), ''), title) AS position,
         category, publish_date, company, skills,
         CASE WHEN area_name IS NULL OR area_name = '' OR len(area_parts) = 1 THEN 'Uzbekistan'
              ELSE regexp_replace(area_parts[1], '^{WS}+|{WS}+$', '', 'g') END AS country,
         CASE WHEN area_name IS NULL OR area_name = '' THEN ''
              WHEN len(area_parts) = 1 THEN regexp_replace(area_name, '^{WS}+|{WS}+$', '', 'g')
              ELSE regexp_replace(area_parts[2], '^{WS}+|{WS}+$', '', 'g') END AS location,
         min_salary, max_salary, currency
  FROM parsed0
),
vacancies AS (
  SELECT h_id, title, position, category, publish_date, company, skills, country, location,
         min_salary, max_salary, currency FROM parsed /* earlier years */
),
companies AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INTEGER) AS id, name, website FROM (
    SELECT company AS name, min(first_seq) AS first_seq, arg_min_null(website, first_seq) AS website
    FROM parsed WHERE company IS NOT NULL GROUP BY company)
),
locations AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seq) AS INTEGER) AS id, country, city FROM (
    SELECT country, location AS city, min(first_seq) AS first_seq FROM parsed GROUP BY country, location)
),
mentions AS (
  SELECT h_id, first_seq, pos, s.name AS raw_name,
         translate(lower(regexp_replace(s.name, '^{WS}+|{WS}+$', '', 'g')), '–—', '--') AS name
  FROM (SELECT h_id, first_seq, unnest(key_skills) AS s, generate_subscripts(key_skills, 1) - 1 AS pos FROM parsed)
),
skills AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seq, pos) AS INTEGER) AS id, name FROM (
    SELECT name, arg_min(first_seq, (first_seq, pos)) AS first_seq, arg_min(pos, (first_seq, pos)) AS pos
    FROM mentions WHERE name IS NOT NULL AND name <> '' GROUP BY name)
),
links AS (
  SELECT DISTINCT m.h_id, s.id AS skill_id FROM mentions m JOIN skills s ON s.name = m.name
),
dict AS (
  SELECT dict, source, any_value(target) AS target FROM label_map GROUP BY dict, source
),
prepared0 AS (
  SELECT v.h_id, v.title, v.position, v.category, v.publish_date, v.company,
         CASE WHEN v.skills IS NULL OR v.skills = '' THEN 'not specified' ELSE v.skills END AS skills0,
         'Uzbekistan' AS country,
         CASE WHEN v.location IS NULL OR v.location = '' THEN 'Tashkent' ELSE v.location END AS location0,
         v.min_salary, v.max_salary, v.currency
  FROM vacancies v
),
prepared AS (
  SELECT p.h_id, p.title, p.position, p.category, p.publish_date, p.company,
         array_to_string(list_transform(string_split(p.skills0, ';'),
           lambda t: coalesce(map_extract_value(sk.m, regexp_replace(t, '^{WS}+|{WS}+$', '', 'g')),
                         regexp_replace(t, '^{WS}+|{WS}+$', '', 'g'))), ';') AS skills,
         p.country,
         coalesce(dl.target, p.location0) AS location,
         p.min_salary, p.max_salary, p.currency,
         CAST(round_even(CASE WHEN p.currency = 'UZS' THEN p.min_salary * 0.000078125
                              WHEN p.currency = 'USD' THEN p.min_salary
                              WHEN p.currency = 'EUR' THEN p.min_salary * 1.08 END, 2) AS DECIMAL(18,2)) AS min_salary_usd,
         CAST(round_even(CASE WHEN p.currency = 'UZS' THEN p.max_salary * 0.000078125
                              WHEN p.currency = 'USD' THEN p.max_salary
                              WHEN p.currency = 'EUR' THEN p.max_salary * 1.08 END, 2) AS DECIMAL(18,2)) AS max_salary_usd,
         coalesce(dc.target, 'Other') AS category_en
  FROM prepared0 p
  CROSS JOIN (SELECT map(list(source), list(target)) AS m FROM dict WHERE dict = 'skill_pass2') sk
  LEFT JOIN dict dl ON dl.dict = 'location' AND dl.source = p.location0
  LEFT JOIN dict dc ON dc.dict = 'category' AND dc.source = p.category
),
relevant AS (
  SELECT p.*,
         CASE WHEN min_salary_usd IS NOT NULL AND max_salary_usd IS NOT NULL
              THEN '$' || CAST(CAST(round_even(min_salary_usd, 0) AS BIGINT) AS VARCHAR) || ' – $'
                   || CAST(CAST(round_even(max_salary_usd, 0) AS BIGINT) AS VARCHAR)
              ELSE 'Not disclosed' END AS salary_range_usd,
         strftime(publish_date, '%b %d') AS date_label
  FROM prepared p WHERE category_en IN (SELECT category_en FROM category_allowlist)
),
clean_vacancies AS (
  SELECT r.h_id, r.title, r.position, r.category, r.publish_date, coalesce(dco.target, r.company) AS company,
         r.skills, r.country, r.location, r.min_salary, r.max_salary, r.currency, r.min_salary_usd,
         r.max_salary_usd, r.category_en, r.salary_range_usd, r.date_label
  FROM relevant r LEFT JOIN dict dco ON dco.dict = 'company' AND dco.source = r.company
),
merge AS (
  SELECT id, name1, min(id) OVER (PARTITION BY name1) AS canonical_id FROM (
    SELECT s.id, coalesce(d.target, s.name) AS name1 FROM skills s
    LEFT JOIN dict d ON d.dict = 'skill_pass1' AND d.source = s.name)
),
clean_links AS (
  SELECT DISTINCT l.h_id, m.canonical_id AS skill_id FROM links l JOIN merge m ON m.id = l.skill_id
  WHERE l.h_id IN (SELECT h_id FROM clean_vacancies)
),
skill_types AS (
  SELECT name, CASE min(CASE skill_type WHEN 'Technical' THEN 1 WHEN 'Soft' THEN 2 WHEN 'Language' THEN 3 END)
                 WHEN 1 THEN 'Technical' WHEN 2 THEN 'Soft' WHEN 3 THEN 'Language' END AS skill_type
  FROM skill_classes WHERE skill_type IN ('Technical', 'Soft', 'Language') GROUP BY name
),
clean_skills AS (
  SELECT m.id, coalesce(d.target, m.name1) AS name, coalesce(t.skill_type, 'Technical') AS skill_type
  FROM merge m
  LEFT JOIN dict d ON d.dict = 'skill_pass2' AND d.source = m.name1
  LEFT JOIN skill_types t ON t.name = coalesce(d.target, m.name1)
  WHERE m.id = m.canonical_id AND m.id IN (SELECT skill_id FROM clean_links)
)
"""


def _u1(c: str) -> str:
    return (f"CAST(CASE WHEN currency = 'UZS' THEN {c} * 0.00008 WHEN currency = 'EUR' THEN {c} * 1.08 "
            f"ELSE {c} END AS DOUBLE)")


def _u2(c: str) -> str:
    return f"CAST(CASE WHEN currency = 'UZS' THEN {c} * 0.00008 ELSE {c} END AS DOUBLE)"


def _u3(c: str) -> str:
    return (f"CAST(CASE WHEN currency = 'UZS' THEN {c} * 0.00008 WHEN currency = 'USD' THEN {c} END "
            f"AS DOUBLE)")


def _u4(c: str) -> str:
    return (f"CAST(round_even(CASE WHEN currency = 'UZS' THEN {c} * 0.000078125 WHEN currency = 'USD' THEN {c} "
            f"WHEN currency = 'EUR' THEN {c} * 1.08 END, 2) AS DECIMAL(18,2))")


LISTED_IDS = "SELECT run_id, id, search, page, pos FROM listed"
POSTING_DETAILS = (
    "SELECT seq, id, name, published_at, employer, area, salary, key_skills, professional_roles, "
    "specializations, run_id, landed_at FROM details"
)
DOCS_QUARANTINE = """
SELECT seq, run_id, id, reason, copies FROM (
  SELECT d.seq, any_value(d.run_id) AS run_id, any_value(d.id) AS id, count(*) AS copies,
    CASE WHEN any_value(d.id) IS NULL THEN 'unreadable'
         WHEN NOT regexp_full_match(any_value(d.id), '[0-9]{1,18}') THEN 'bad_id'
         WHEN NOT EXISTS (SELECT 1 FROM listed l WHERE l.run_id = any_value(d.run_id) AND l.id = any_value(d.id))
           THEN 'not_listed' END AS reason
  FROM posting_docs d GROUP BY d.seq
) WHERE reason IS NOT NULL
"""
DEDUP_POSTINGS = "SELECT h_id, first_seq, first_run, copies, runs FROM first_docs"
PARSE_POSTINGS = "SELECT * FROM vacancies"
DIM_COMPANIES = "SELECT id, name, website FROM companies"
DIM_LOCATIONS = "SELECT id, country, city FROM locations"
DIM_SKILLS = "SELECT id, name FROM skills"
POSTING_SKILL_LINKS = "SELECT h_id, skill_id FROM links"
VW_VACANCIES_FULL = f"""
SELECT h_id, title, position, category, publish_date, company, country, location, min_salary, max_salary,
       currency, {_u1('min_salary')} AS min_salary_usd, {_u1('max_salary')} AS max_salary_usd, skills
FROM vacancies
"""
VW_SKILL_DEMAND = """
SELECT s.name AS skill_name, count(*) AS vacancy_count, count(DISTINCT v.company) AS company_count
FROM links l JOIN skills s ON s.id = l.skill_id JOIN vacancies v ON v.h_id = l.h_id GROUP BY s.name
"""
VW_SALARY_BY_CATEGORY = f"""
SELECT category, count(*) AS vacancy_count,
       CAST(sum({_u1('min_salary')}) AS DOUBLE) / nullif(count({_u1('min_salary')}), 0) AS avg_min_usd,
       CAST(sum({_u1('max_salary')}) AS DOUBLE) / nullif(count({_u1('max_salary')}), 0) AS avg_max_usd,
       min({_u2('min_salary')}) AS floor_usd, max({_u2('max_salary')}) AS ceiling_usd
FROM vacancies WHERE category IS NOT NULL GROUP BY category
"""
VW_DAILY_POSTING_TREND = """
SELECT publish_date, vacancies_posted, unique_companies,
       sum(vacancies_posted) OVER (ORDER BY publish_date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_total
FROM (SELECT publish_date, count(*) AS vacancies_posted, count(DISTINCT company) AS unique_companies
      FROM vacancies GROUP BY publish_date)
"""
VW_TOP_HIRING_COMPANIES = f"""
SELECT v.company, c.website, count(*) AS open_positions, min(v.publish_date) AS first_posted,
       max(v.publish_date) AS last_posted, avg({_u3('v.max_salary')}) AS avg_max_salary_usd
FROM vacancies v LEFT JOIN companies c ON c.name = v.company GROUP BY v.company, c.website
""".replace("currency", "v.currency")
VW_LOCATION_HEATMAP = f"""
SELECT country, location AS city, count(*) AS vacancy_count, count(DISTINCT company) AS company_count,
       avg({_u3('min_salary')}) AS avg_min_usd
FROM vacancies GROUP BY country, location
"""
CURRENCY_PRESETS = f"""
SELECT h_id, {_u1('min_salary')} AS min_u1, {_u1('max_salary')} AS max_u1,
       {_u2('min_salary')} AS min_u2, {_u2('max_salary')} AS max_u2,
       {_u3('min_salary')} AS min_u3, {_u3('max_salary')} AS max_u3,
       {_u4('min_salary')} AS min_u4, {_u4('max_salary')} AS max_u4
FROM vacancies
"""
TABLE_COUNTS = """
SELECT 'vacancies' AS table_name, count(*) AS row_count FROM vacancies
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'skills', count(*) FROM skills
UNION ALL SELECT 'vacancy_skill', count(*) FROM links
UNION ALL SELECT 'clean_vacancies', count(*) FROM clean_vacancies
UNION ALL SELECT 'clean_skills', count(*) FROM clean_skills
UNION ALL SELECT 'clean_links', count(*) FROM clean_links
UNION ALL SELECT 'skills_in_use', count(DISTINCT skill_id) FROM links
"""
NULL_PROFILE = """
SELECT column_name, data_type, nulls, n - nulls AS non_nulls FROM (
  SELECT 'h_id' AS column_name, 'bigint' AS data_type, count(*) - count(h_id) AS nulls, count(*) AS n FROM vacancies
  UNION ALL SELECT 'title', 'string', count(*) - count(title), count(*) FROM vacancies
  UNION ALL SELECT 'position', 'string', count(*) - count(position), count(*) FROM vacancies
  UNION ALL SELECT 'category', 'string', count(*) - count(category), count(*) FROM vacancies
  UNION ALL SELECT 'publish_date', 'date', count(*) - count(publish_date), count(*) FROM vacancies
  UNION ALL SELECT 'company', 'string', count(*) - count(company), count(*) FROM vacancies
  UNION ALL SELECT 'skills', 'string', count(*) - count(skills), count(*) FROM vacancies
  UNION ALL SELECT 'country', 'string', count(*) - count(country), count(*) FROM vacancies
  UNION ALL SELECT 'location', 'string', count(*) - count(location), count(*) FROM vacancies
  UNION ALL SELECT 'min_salary', 'decimal(18,2)', count(*) - count(min_salary), count(*) FROM vacancies
  UNION ALL SELECT 'max_salary', 'decimal(18,2)', count(*) - count(max_salary), count(*) FROM vacancies
  UNION ALL SELECT 'currency', 'string', count(*) - count(currency), count(*) FROM vacancies
)
"""
VALUE_COUNTS = """
SELECT 'currency' AS column_name, currency AS value, count(*) AS n FROM vacancies WHERE currency IS NOT NULL GROUP BY 2
UNION ALL SELECT 'category', category, count(*) FROM vacancies WHERE category IS NOT NULL GROUP BY 2
UNION ALL SELECT 'category_en', category_en, count(*) FROM prepared GROUP BY 2
UNION ALL SELECT 'location', location, count(*) FROM prepared WHERE location IS NOT NULL GROUP BY 2
UNION ALL SELECT 'skill_type', skill_type, count(*) FROM clean_skills GROUP BY 2
"""
CURATE_POSTINGS = "SELECT * FROM clean_vacancies"
MERGE_SKILL_SYNONYMS = "SELECT id, name1, canonical_id FROM merge"
CURATE_LINKS = "SELECT h_id, skill_id FROM clean_links"
CURATE_SKILLS = "SELECT id, name, skill_type FROM clean_skills"
UNTRANSLATED_SKILLS = "SELECT id, name FROM clean_skills WHERE regexp_matches(name, '[а-яА-ЯёЁ]')"
UNTRANSLATED_COMPANIES = """
SELECT DISTINCT 'before' AS stage, company FROM relevant WHERE regexp_matches(company, '[а-яА-ЯёЁ]')
UNION ALL
SELECT DISTINCT 'after', company FROM clean_vacancies WHERE regexp_matches(company, '[а-яА-ЯёЁ]')
"""
SKILLS_OF_TYPE = "SELECT id, skill_type, name FROM clean_skills WHERE skill_type IN ('Language', 'Soft')"
TRANSLATED_COMPANIES = """
SELECT c.id, coalesce(d.target, c.name) AS name, c.website FROM companies c
LEFT JOIN dict d ON d.dict = 'company' AND d.source = c.name
"""
COMPANY_NAME_VARIANTS = rf"""
SELECT norm, company, n, variants FROM (
  SELECT norm, company, n, count(*) OVER (PARTITION BY norm) AS variants FROM (
    SELECT trim(regexp_replace(lower(company), '{WS}+', ' ', 'g')) AS norm, company, count(*) AS n
    FROM vacancies WHERE company IS NOT NULL GROUP BY company))
WHERE variants >= 2
"""
CATEGORY_SHARE = """
SELECT category_en, n, CAST(round_even(CAST(n * 100 AS DECIMAL(38,10)) / sum(n) OVER (), 1) AS DOUBLE) AS pct
FROM (SELECT category_en, count(*) AS n FROM clean_vacancies GROUP BY category_en)
"""
DAILY_COUNTS = "SELECT publish_date, count(*) AS n FROM clean_vacancies WHERE publish_date IS NOT NULL GROUP BY 1"
PEAK_DAY = f"SELECT publish_date, n FROM ({DAILY_COUNTS}) ORDER BY n DESC, publish_date LIMIT 1"
SKILL_TYPE_DEMAND = """
SELECT s.skill_type, count(*) AS mentions FROM clean_links l JOIN clean_skills s ON s.id = l.skill_id GROUP BY 1
"""
SALARY_DISCLOSURE = """
SELECT count(*) AS total, count(min_salary_usd) AS disclosed, count(*) - count(min_salary_usd) AS undisclosed,
       100.0 * count(min_salary_usd) / nullif(count(*), 0) AS disclosed_pct,
       100.0 * (count(*) - count(min_salary_usd)) / nullif(count(*), 0) AS undisclosed_pct
FROM clean_vacancies
"""
SALARY_SUMMARY = """
SELECT median(CAST(min_salary_usd AS DOUBLE)) AS median_min, median(CAST(max_salary_usd AS DOUBLE)) AS median_max,
       CAST(min(min_salary_usd) AS DOUBLE) AS lowest_min, CAST(max(max_salary_usd) AS DOUBLE) AS highest_max
FROM clean_vacancies WHERE min_salary_usd IS NOT NULL
"""
HEADLINE_KPIS = """
SELECT count(*) AS postings, count(DISTINCT company) AS companies,
       100.0 * count(min_salary_usd) / nullif(count(*), 0) AS disclosure_pct
FROM clean_vacancies
"""
TOP_SKILLS_RAW = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, name) AS INTEGER) AS rank, name, n FROM (
  SELECT s.name, count(*) AS n FROM links l JOIN skills s ON s.id = l.skill_id GROUP BY s.name)
ORDER BY rank LIMIT 30
"""
TOP_SKILLS_MERGED = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, name, id) AS INTEGER) AS rank, name, n FROM (
  SELECT m.id, m.name1 AS name, count(*) AS n FROM clean_links l JOIN merge m ON m.id = l.skill_id GROUP BY m.id, m.name1)
ORDER BY rank LIMIT 15
"""
TOP_SKILLS_BY_TYPE = """
SELECT skill_type, rank, name, n FROM (
  SELECT skill_type, CAST(row_number() OVER (PARTITION BY skill_type ORDER BY n DESC, name) AS INTEGER) AS rank, name, n
  FROM (SELECT s.skill_type, s.name, count(*) AS n FROM clean_links l JOIN clean_skills s ON s.id = l.skill_id
        GROUP BY s.skill_type, s.name))
WHERE (skill_type = 'Technical' AND rank <= 15) OR (skill_type = 'Soft' AND rank <= 8)
"""
TOP_COMPANIES = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, company) AS INTEGER) AS rank, company, n FROM (
  SELECT company, count(*) AS n FROM clean_vacancies WHERE company IS NOT NULL GROUP BY company)
ORDER BY rank LIMIT 10
"""
SALARY_RANKING = """
SELECT row_number() OVER (ORDER BY min_salary_usd, h_id) AS rank, h_id, company, category_en, min_salary_usd,
       max_salary_usd, coalesce(max_salary_usd, min_salary_usd) AS plot_max, salary_range_usd
FROM clean_vacancies WHERE min_salary_usd IS NOT NULL
"""
SKILL_DEMAND_BY_CATEGORY = """
SELECT v.category_en, s.name AS skill_name, count(*) AS mentions, count(DISTINCT l.h_id) AS postings
FROM clean_links l JOIN clean_skills s ON s.id = l.skill_id JOIN clean_vacancies v ON v.h_id = l.h_id
GROUP BY 1, 2
"""
SALARY_BY_SKILL = """
SELECT skill_name, count(*) AS postings, median(CAST(min_salary_usd AS DOUBLE)) AS median_min_usd FROM (
  SELECT DISTINCT s.name AS skill_name, l.h_id, v.min_salary_usd
  FROM clean_links l JOIN clean_skills s ON s.id = l.skill_id JOIN clean_vacancies v ON v.h_id = l.h_id
  WHERE v.min_salary_usd IS NOT NULL)
GROUP BY skill_name
"""
SALARY_BY_LOCATION = """
SELECT location, count(*) AS postings, count(min_salary_usd) AS disclosed,
       median(CAST(min_salary_usd AS DOUBLE)) AS median_min_usd
FROM clean_vacancies GROUP BY location
"""
SKILL_DEMAND_TREND = """
SELECT s.name AS skill_name, CAST(date_trunc('month', v.publish_date) AS DATE) AS month,
       count(DISTINCT l.h_id) AS postings
FROM clean_links l JOIN clean_skills s ON s.id = l.skill_id JOIN clean_vacancies v ON v.h_id = l.h_id
WHERE v.publish_date IS NOT NULL GROUP BY 1, 2
"""
MONTHLY_COMPANY_TREND = """
SELECT company, CAST(date_trunc('month', publish_date) AS DATE) AS month, count(*) AS postings
FROM vacancies WHERE company IS NOT NULL AND publish_date IS NOT NULL GROUP BY 1, 2
"""
_JOB = ", ".join(f"trim(regexp_replace(lower({c}), '{WS}+', ' ', 'g'))" for c in ("company", "position", "country", "location"))
REPOSTED_OPENINGS = rf"""
SELECT min(h_id) AS opening, arg_min(company, h_id) AS company, arg_min(position, h_id) AS position,
       arg_min(country, h_id) AS country, arg_min(location, h_id) AS location,
       count(*) AS postings, min(publish_date) AS first_posted, max(publish_date) AS last_posted
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY job ORDER BY publish_date, h_id) AS nth FROM (
    SELECT *, CASE WHEN publish_date - lag(publish_date) OVER (PARTITION BY job ORDER BY publish_date, h_id) > 30 THEN 1 ELSE 0 END AS starts
    FROM (SELECT *, row({_JOB}) AS job FROM vacancies
          WHERE company IS NOT NULL AND position IS NOT NULL AND publish_date IS NOT NULL)))
GROUP BY job, nth
UNION ALL
SELECT h_id, company, position, country, location, 1, publish_date, publish_date FROM vacancies
WHERE company IS NULL OR position IS NULL OR publish_date IS NULL
"""
LISTED_WITHOUT_DOC = """
SELECT l.run_id, l.id, l.page, l.pos FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM details d WHERE d.run_id = l.run_id AND d.id = l.id)
"""
PUBLICATION_LAG = """
SELECT CAST(CAST(timezone('UTC', landed_at) AS DATE) - publish_date AS INTEGER) AS lag_days, count(*) AS postings
FROM parsed WHERE publish_date IS NOT NULL GROUP BY 1
"""
SALARY_OUTLIERS = """
SELECT h_id, 'min_above_max' AS rule FROM vacancies WHERE min_salary > max_salary
UNION ALL SELECT h_id, 'non_positive' FROM vacancies WHERE min_salary <= 0 OR max_salary <= 0
UNION ALL SELECT h_id, 'unknown_currency' FROM vacancies
  WHERE (min_salary IS NOT NULL OR max_salary IS NOT NULL) AND (currency IS NULL OR currency NOT IN ('UZS', 'USD', 'EUR'))
"""
SKILL_SPELLING_VARIANTS = """
SELECT raw_name, coalesce(any_value(name), '') AS normalized, count(*) AS mentions, count(DISTINCT h_id) AS postings
FROM mentions WHERE raw_name IS NOT NULL GROUP BY raw_name
"""
DICTIONARY_GAPS = """
SELECT 'category' AS dict, category AS value, count(*) AS n FROM vacancies
  WHERE category IS NOT NULL AND category NOT IN (SELECT source FROM dict WHERE dict = 'category') GROUP BY 2
UNION ALL
SELECT 'location', loc, count(*) FROM (
  SELECT CASE WHEN location IS NULL OR location = '' THEN 'Tashkent' ELSE location END AS loc FROM vacancies)
  WHERE loc NOT IN (SELECT source FROM dict WHERE dict = 'location') GROUP BY 2
UNION ALL
SELECT 'skill_pass1', s.name, count(l.h_id) FROM skills s LEFT JOIN links l ON l.skill_id = s.id
  WHERE s.name NOT IN (SELECT source FROM dict WHERE dict = 'skill_pass1') GROUP BY 2
UNION ALL
SELECT 'company', company, count(*) FROM vacancies
  WHERE company IS NOT NULL AND company NOT IN (SELECT source FROM dict WHERE dict = 'company') GROUP BY 2
"""
SEARCH_COVERAGE = """
WITH per_id AS (SELECT id, count(DISTINCT search) AS n_searches FROM listed GROUP BY id),
found AS (
  SELECT DISTINCT l.search, l.id FROM listed l
  WHERE EXISTS (SELECT 1 FROM details d WHERE d.run_id = l.run_id AND d.id = l.id)
)
SELECT l.search, count(DISTINCT l.run_id) AS runs, count(DISTINCT l.id) AS listed,
       (SELECT count(*) FROM found f WHERE f.search = l.search) AS postings,
       (SELECT count(*) FROM found f JOIN per_id p ON p.id = f.id WHERE f.search = l.search AND p.n_searches = 1)
         AS only_here
FROM listed l GROUP BY l.search
"""
RUN_SUMMARY = """
WITH runs AS (SELECT run_id FROM search_pages UNION SELECT run_id FROM posting_docs)
SELECT r.run_id,
  (SELECT count(DISTINCT page) FROM search_pages p WHERE p.run_id = r.run_id) AS pages,
  (SELECT count(*) FROM listed l WHERE l.run_id = r.run_id) AS listed,
  (SELECT count(DISTINCT seq) FROM posting_docs d WHERE d.run_id = r.run_id) AS landed,
  (SELECT count(*) FROM details d WHERE d.run_id = r.run_id) AS kept,
  (SELECT count(DISTINCT seq) FROM posting_docs d WHERE d.run_id = r.run_id) - (SELECT count(*) FROM details d WHERE d.run_id = r.run_id) AS rejected,
  (SELECT count(*) FROM first_docs f WHERE f.first_run = r.run_id) AS new_postings
FROM runs r
"""

YEAR_OVER_YEAR = """
WITH months AS (
  SELECT category_en, CAST(date_trunc('month', publish_date) AS DATE) AS month, count(*) AS postings,
         median(CAST(min_salary_usd AS DOUBLE)) AS median_min_usd
  FROM clean_vacancies WHERE publish_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.*, b.postings AS postings_before, b.median_min_usd AS median_before
FROM months m LEFT JOIN months b ON b.category_en = m.category_en AND b.month = m.month - INTERVAL 12 MONTH
"""
STREAM_DAILY_TREND = """
SELECT publish_date, count(*) AS postings FROM vacancies WHERE publish_date IS NOT NULL GROUP BY 1
"""
STREAM_SKILL_DEMAND = """
SELECT name AS skill_name, count(DISTINCT h_id) AS postings FROM mentions
WHERE name IS NOT NULL AND name <> '' GROUP BY 1
"""

_QUERIES = {
    "listed_ids": LISTED_IDS,
    "posting_details": POSTING_DETAILS,
    "docs_quarantine": DOCS_QUARANTINE,
    "dedup_postings": DEDUP_POSTINGS,
    "parse_postings": PARSE_POSTINGS,
    "csv_import": PARSE_POSTINGS,
    "stream_ingest_postings": PARSE_POSTINGS,
    "stream_daily_trend": STREAM_DAILY_TREND,
    "stream_skill_demand": STREAM_SKILL_DEMAND,
    "dim_companies": DIM_COMPANIES,
    "dim_locations": DIM_LOCATIONS,
    "dim_skills": DIM_SKILLS,
    "posting_skill_links": POSTING_SKILL_LINKS,
    "vw_vacancies_full": VW_VACANCIES_FULL,
    "vw_skill_demand": VW_SKILL_DEMAND,
    "vw_salary_by_category": VW_SALARY_BY_CATEGORY,
    "vw_daily_posting_trend": VW_DAILY_POSTING_TREND,
    "vw_top_hiring_companies": VW_TOP_HIRING_COMPANIES,
    "vw_location_heatmap": VW_LOCATION_HEATMAP,
    "currency_presets": CURRENCY_PRESETS,
    "table_counts": TABLE_COUNTS,
    "null_profile": NULL_PROFILE,
    "value_counts": VALUE_COUNTS,
    "curate_postings": CURATE_POSTINGS,
    "merge_skill_synonyms": MERGE_SKILL_SYNONYMS,
    "curate_links": CURATE_LINKS,
    "curate_skills": CURATE_SKILLS,
    "untranslated_skills": UNTRANSLATED_SKILLS,
    "untranslated_companies": UNTRANSLATED_COMPANIES,
    "skills_of_type": SKILLS_OF_TYPE,
    "translated_companies": TRANSLATED_COMPANIES,
    "company_name_variants": COMPANY_NAME_VARIANTS,
    "category_share": CATEGORY_SHARE,
    "daily_counts": DAILY_COUNTS,
    "peak_day": PEAK_DAY,
    "skill_type_demand": SKILL_TYPE_DEMAND,
    "salary_disclosure": SALARY_DISCLOSURE,
    "salary_summary": SALARY_SUMMARY,
    "headline_kpis": HEADLINE_KPIS,
    "top_skills_raw": TOP_SKILLS_RAW,
    "top_skills_merged": TOP_SKILLS_MERGED,
    "top_skills_by_type": TOP_SKILLS_BY_TYPE,
    "top_companies": TOP_COMPANIES,
    "salary_ranking": SALARY_RANKING,
    "skill_demand_by_category": SKILL_DEMAND_BY_CATEGORY,
    "salary_by_skill": SALARY_BY_SKILL,
    "salary_by_location": SALARY_BY_LOCATION,
    "monthly_company_trend": MONTHLY_COMPANY_TREND,
    "skill_demand_trend": SKILL_DEMAND_TREND,
    "reposted_openings": REPOSTED_OPENINGS,
    "listed_without_doc": LISTED_WITHOUT_DOC,
    "publication_lag": PUBLICATION_LAG,
    "salary_outliers": SALARY_OUTLIERS,
    "skill_spelling_variants": SKILL_SPELLING_VARIANTS,
    "dictionary_gaps": DICTIONARY_GAPS,
    "search_coverage": SEARCH_COVERAGE,
    "run_summary": RUN_SUMMARY,
    "year_over_year": YEAR_OVER_YEAR,
}


# Which valid-id documents count: the batch jobs admit those their run
# listed; the streamed ingest admits every readable document.
LISTED_ONLY = "EXISTS (SELECT 1 FROM listed l WHERE l.run_id = d.run_id AND l.id = d.id)"
ANY_READABLE = "TRUE"
# Vacancies of earlier years, for the jobs that put them before the collected ones.
EARLIER_YEARS = "WHERE h_id NOT IN (SELECT h_id FROM vacancy_archive) UNION ALL SELECT * FROM vacancy_archive"
_ALL_YEARS = {"year_over_year"}
_STREAMED = {"stream_ingest_postings", "stream_daily_trend", "stream_skill_demand"}


def query_sql(name: str) -> str:
    """The full statement for one job: the shared expressions, then its select."""
    base = BASE.replace("{admitted}", ANY_READABLE if name in _STREAMED else LISTED_ONLY).strip()
    if name in _ALL_YEARS:
        base = base.replace("/* earlier years */", EARLIER_YEARS)
    body = _QUERIES[name].strip()
    if body.upper().startswith("WITH "):
        return f"WITH {base},\n{body[5:]}"
    return f"WITH {base}\n{body}"


def all_queries() -> dict[str, str]:
    return {name: query_sql(name) for name in _QUERIES}
