-- Definitions that every statement may use. Contacts and companies are handled together, told apart
-- by object_type, with the payload of both side by side.
WITH RECURSIVE
kinds(object_type, version_property, payload) AS (
  VALUES
    ('contacts', 'lastmodifieddate', ['email', 'firstname', 'lastname', 'phone', 'jobtitle', 'company']),
    ('companies', 'hs_lastmodifieddate', ['name', 'domain', 'industry', 'city', 'country'])
),
watermarks AS (
  SELECT object_type, date_trunc('millisecond', watermark) AS since
  FROM kinds LEFT JOIN sync_state USING (object_type)
),

good_pages AS (
  SELECT * FROM (
    SELECT * EXCLUDE (body), try_cast(nullif(body, '') AS JSON) AS page
    FROM api_pages WHERE http_status = 200
  ) WHERE json_type(page) = 'OBJECT'
),
page_records AS (
  SELECT * EXCLUDE (results),
         CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS position,
         unnest(results).id AS id,
         unnest(results).properties AS properties
  FROM (
    SELECT * EXCLUDE (page),
           from_json(page -> 'results', '[{"id": "VARCHAR", "properties": "MAP(VARCHAR, VARCHAR)"}]') AS results
    FROM good_pages
  )
),

-- Every record of the feeds, the listings and the pages, with its times parsed.
raw_records AS (
  SELECT *, properties[version_property] AS version_text, properties['createdate'] AS created_text
  FROM (
    SELECT 'feed' AS origin, 'contacts' AS object_type, * FROM contact_feed
    UNION ALL BY NAME SELECT 'feed' AS origin, 'companies' AS object_type, * FROM company_feed
    UNION ALL BY NAME SELECT 'listing' AS origin, 'contacts' AS object_type, * FROM contact_listing
    UNION ALL BY NAME SELECT 'listing' AS origin, 'companies' AS object_type, * FROM company_listing
    UNION ALL BY NAME
    SELECT 'pages' AS origin, object_type, row_number() OVER (ORDER BY page_id, position) AS seq,
           id, properties, fetched_at AS received_at, scan_id, endpoint
    FROM page_records WHERE id IS NOT NULL AND properties IS NOT NULL
  ) JOIN kinds USING (object_type)
),
times AS (
  SELECT text, CASE
    WHEN regexp_full_match(text, '[0-9]+')
      THEN epoch_ms(CASE WHEN try_cast(text AS BIGINT) <= 253402300799999 THEN try_cast(text AS BIGINT) END)
    WHEN iso.day >= '0001' AND iso.clock NOT LIKE '24%'
      THEN try_cast(rtrim(iso.day || ' ' || iso.clock || left(iso.fraction, 7)) AS TIMESTAMP)
           - to_minutes(coalesce(try_cast(iso.sign || iso.hours AS INTEGER) * 60
                                 + try_cast(iso.sign || iso.minutes AS INTEGER), 0))
  END AS time
  FROM (
    SELECT text, regexp_extract(
      text,
      '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d)(\.\d+)?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
      ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS iso
    FROM (SELECT version_text AS text FROM raw_records UNION SELECT created_text FROM raw_records)
  )
),
records AS (
  SELECT r.*, created.time AS created_at, modified.time AS modified_at,
         date_trunc('millisecond', modified.time) AS version_ms,
         properties['email'] AS email, properties['firstname'] AS firstname,
         properties['lastname'] AS lastname, properties['phone'] AS phone,
         properties['jobtitle'] AS jobtitle, properties['company'] AS company,
         properties['name'] AS name, properties['domain'] AS domain,
         properties['industry'] AS industry, properties['city'] AS city,
         properties['country'] AS country
  FROM raw_records r
  LEFT JOIN times created ON created.text = created_text
  LEFT JOIN times modified ON modified.text = version_text
),
feed AS (SELECT * FROM records WHERE origin = 'feed'),
contact_changes AS (SELECT * FROM feed WHERE object_type = 'contacts'),
company_changes AS (SELECT * FROM feed WHERE object_type = 'companies'),
listed AS (
  SELECT 'contacts' AS object_type, id FROM contact_listing
  UNION SELECT 'companies', id FROM company_listing
),

-- The sets of records that a run may fetch: each origin whole, and the feed from the watermark to
-- the run time ('pending') or to a quarter of an hour later ('pending_later').
batches AS (
  SELECT origin AS batch, * FROM records
  UNION ALL
  SELECT batch, feed.*
  FROM feed JOIN watermarks USING (object_type)
  JOIN (VALUES ('pending', TIMESTAMP '2025-07-01'), ('pending_later', TIMESTAMP '2025-07-01 00:15:00'))
    runs(batch, run_at) ON version_ms <= run_at
  WHERE since IS NULL OR version_ms >= since
),
text_winners AS (
  SELECT * FROM (SELECT *, min(seq) OVER (PARTITION BY batch, object_type, id) AS first_seq FROM batches)
  QUALIFY 1 = row_number() OVER (
    PARTITION BY batch, object_type, id
    ORDER BY seq = first_seq AND coalesce(version_text, '') = '' DESC, version_text DESC NULLS LAST, seq)
),
time_winners AS (
  SELECT * FROM batches
  QUALIFY 1 = row_number() OVER (PARTITION BY batch, object_type, id ORDER BY modified_at DESC NULLS LAST, seq)
),

stored AS (
  SELECT 'contacts' AS object_type, * FROM contacts
  UNION ALL BY NAME SELECT 'companies' AS object_type, * FROM companies
),
collapsed AS (
  SELECT object_type, id, max(COLUMNS(* EXCLUDE (object_type, id))) FROM stored GROUP BY object_type, id
),
collapsed_contacts AS (SELECT id, max(COLUMNS(* EXCLUDE (id))) FROM contacts GROUP BY id),
collapsed_companies AS (SELECT id, max(COLUMNS(* EXCLUDE (id))) FROM companies GROUP BY id),

-- The stored rows after the upsert of each batch, still with their duplicates, and then collapsed.
upserted AS (
  SELECT batch, object_type, id, w.email, w.firstname, w.lastname, w.phone, w.jobtitle, w.company,
         w.name, w.domain, w.industry, w.city, w.country, w.created_at, w.modified_at,
         TIMESTAMP '2025-07-01' + if(batch = 'pending_later', INTERVAL 15 MINUTE, INTERVAL 0 MINUTE) AS synced_at,
         if(s.id IS NULL, false, s.is_deleted) AS is_deleted, s.deleted_at
  FROM text_winners w LEFT JOIN stored s USING (object_type, id)
  UNION ALL BY NAME
  SELECT * FROM (SELECT unnest(['listing', 'pages', 'pending', 'pending_later']) AS batch, * FROM stored)
  ANTI JOIN text_winners USING (batch, object_type, id)
),
synced AS (
  SELECT batch, object_type, id, max(COLUMNS(* EXCLUDE (batch, object_type, id)))
  FROM upserted GROUP BY batch, object_type, id
),

-- Reconciliation after the upsert of the pending batch.
active_after_upsert AS (
  SELECT DISTINCT object_type, id FROM upserted WHERE batch = 'pending' AND is_deleted IS NOT TRUE
),
missing AS (FROM listed EXCEPT FROM active_after_upsert),
vanished AS (FROM active_after_upsert EXCEPT FROM listed),
recovered AS (
  SELECT * FROM upserted ANTI JOIN (FROM upserted WHERE batch = 'pending') USING (object_type, id)
  WHERE batch = 'listing'
),
reconciled AS (
  SELECT object_type, id, max(COLUMNS(* EXCLUDE (batch, object_type, id)))
  FROM (
    SELECT u.* REPLACE (
      if(v.id IS NULL, is_deleted, true) AS is_deleted,
      if(v.id IS NULL, deleted_at, TIMESTAMP '2025-07-01') AS deleted_at)
    FROM (FROM upserted WHERE batch = 'pending' UNION ALL FROM recovered) u
    LEFT JOIN vanished v USING (object_type, id)
  )
  GROUP BY object_type, id
),

-- The properties that an export sends for each draft, and the draft's place in the export.
draft_properties AS (
  SELECT object_type, row_no, place, property, value
  FROM (
    FROM (SELECT 'contacts' AS object_type, row_number() OVER (ORDER BY row_no) - 1 AS place, * FROM contact_drafts)
    UNPIVOT INCLUDE NULLS (value FOR property IN (email, firstname, lastname, phone, jobtitle, company))
    UNION ALL
    FROM (SELECT 'companies' AS object_type, row_number() OVER (ORDER BY row_no) - 1 AS place, * FROM company_drafts)
    UNPIVOT INCLUDE NULLS (value FOR property IN (name, domain, industry, city, country))
  )
  WHERE property IN ('email', 'firstname', 'lastname', 'name') OR value <> ''
)
