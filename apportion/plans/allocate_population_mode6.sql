-- Allocation of 2010 block population to county x code x city zones (mode 6),
-- written as the sequence of rewrites of the piece frame: frame, blocks without
-- parcels, undeveloped split blocks, undeveloped whole blocks, unit shares,
-- group quarters.  DuckDB dialect; tables are views under their own names.
WITH
parcel_rows AS (
  SELECT parcel_id, GEOID10, CNTYNAME AS COUNTY, code AS SecField,
         CAST(CityID AS VARCHAR) AS SecField2
  FROM parcels
),
inhabited AS (
  SELECT GEOID10, COUNTYFP10, POP2010, HHP2010, GQ2010, HU2010, OHU2010
  FROM block_estimates
  WHERE coalesce(HU2010 > 0, false) OR coalesce(GQ2010 > 0, false)
),
pieces AS (SELECT DISTINCT GEOID10, COUNTY, SecField, SecField2 FROM parcel_rows),
split_blocks AS (SELECT GEOID10, count(*) AS n FROM pieces GROUP BY GEOID10 HAVING count(*) > 1),
parcel_units AS (
  SELECT parcel_id,
         CASE WHEN count(*) = count(residential_units) THEN sum(residential_units) END AS edunits
  FROM buildings GROUP BY parcel_id
),
pu AS (
  SELECT p.*, coalesce(e.edunits, 0) AS edunits
  FROM parcel_rows p LEFT JOIN parcel_units e ON p.parcel_id = e.parcel_id
),
block_units AS (SELECT GEOID10, count(*) AS parcels, sum(edunits) AS exdunits FROM pu GROUP BY GEOID10),
profile AS (
  SELECT o.GEOID10, b.parcels, b.exdunits, o.HU2010, o.GQ2010
  FROM inhabited o LEFT JOIN block_units b ON o.GEOID10 = b.GEOID10
),
frame0 AS (
  SELECT o.GEOID10, j.COUNTY, j.SecField, j.SecField2,
         o.POP2010, o.HHP2010, o.GQ2010, o.HU2010, o.OHU2010,
         0.0::DOUBLE AS rxHHpop, 0.0::DOUBLE AS rxGQpop
  FROM inhabited o LEFT JOIN pieces j ON o.GEOID10 = j.GEOID10
),
-- blocks without parcels take the zone of their centroid
no_parcels AS (SELECT GEOID10 FROM profile WHERE parcels IS NULL OR parcels = 0),
lookup_no_parcels AS (
  SELECT GEOID10, CNTYNAME AS bCOUNTY, code AS bSecField, CAST(CityID AS VARCHAR) AS bSecField2
  FROM centroid_zones WHERE GEOID10 IN (SELECT GEOID10 FROM no_parcels)
),
frame1 AS (
  SELECT d.GEOID10,
         CASE WHEN d.COUNTY IS NULL AND b.bSecField IS NOT NULL THEN b.bCOUNTY ELSE d.COUNTY END AS COUNTY,
         CASE WHEN d.SecField IS NULL AND b.bSecField IS NOT NULL THEN b.bSecField ELSE d.SecField END AS SecField,
         CASE WHEN d.SecField2 IS NULL AND b.bSecField2 IS NOT NULL THEN b.bSecField2 ELSE d.SecField2 END AS SecField2,
         d.POP2010, d.HHP2010, d.GQ2010, d.HU2010, d.OHU2010,
         CASE WHEN b.bSecField IS NOT NULL THEN 1.0 ELSE d.rxHHpop END AS rxHHpop,
         d.rxGQpop
  FROM frame0 d LEFT JOIN lookup_no_parcels b ON d.GEOID10 = b.GEOID10
),
-- undeveloped blocks split among zones: fill missing keys from the centroid zone
undeveloped AS (SELECT * FROM profile WHERE parcels IS NOT NULL AND (exdunits = 0 OR exdunits IS NULL)),
undeveloped_split AS (SELECT n.GEOID10 FROM undeveloped n JOIN split_blocks ON n.GEOID10 = split_blocks.GEOID10),
lookup_split AS (
  SELECT GEOID10, CNTYNAME AS bCOUNTY, code AS bSecField, CAST(CityID AS VARCHAR) AS bSecField2
  FROM centroid_zones WHERE GEOID10 IN (SELECT GEOID10 FROM undeveloped_split)
),
frame2a AS (
  SELECT d.GEOID10,
         CASE WHEN d.COUNTY IS NULL AND b.bCOUNTY IS NOT NULL THEN b.bCOUNTY ELSE d.COUNTY END AS COUNTY,
         CASE WHEN d.SecField IS NULL AND b.bSecField IS NOT NULL THEN b.bSecField ELSE d.SecField END AS SecField,
         CASE WHEN d.SecField2 IS NULL AND b.bSecField2 IS NOT NULL THEN b.bSecField2 ELSE d.SecField2 END AS SecField2,
         d.POP2010, d.HHP2010, d.GQ2010, d.HU2010, d.OHU2010, d.rxHHpop, d.rxGQpop,
         b.bCOUNTY, b.bSecField, b.bSecField2
  FROM frame1 d LEFT JOIN lookup_split b ON d.GEOID10 = b.GEOID10
),
frame2 AS (
  SELECT GEOID10, COUNTY, SecField, SecField2, POP2010, HHP2010, GQ2010, HU2010, OHU2010,
         CASE WHEN (bCOUNTY IS NOT NULL AND bCOUNTY = COUNTY AND bSecField = SecField AND bSecField2 = SecField2) THEN 1.0
              WHEN NOT (bCOUNTY IS NOT NULL AND bCOUNTY = COUNTY AND bSecField = SecField AND bSecField2 = SecField2) THEN rxHHpop
         END AS rxHHpop,
         rxGQpop
  FROM frame2a
),
-- undeveloped blocks in one zone take all of it
undeveloped_whole AS (
  SELECT n.GEOID10 FROM undeveloped n
  WHERE NOT EXISTS (SELECT 1 FROM undeveloped_split s WHERE s.GEOID10 = n.GEOID10)
),
frame3 AS (
  SELECT d.GEOID10, d.COUNTY, d.SecField, d.SecField2, d.POP2010, d.HHP2010, d.GQ2010, d.HU2010, d.OHU2010,
         CASE WHEN ns.GEOID10 IS NOT NULL THEN 1.0 ELSE d.rxHHpop END AS rxHHpop, d.rxGQpop
  FROM frame2 d LEFT JOIN undeveloped_whole ns ON d.GEOID10 = ns.GEOID10
),
-- unit shares by labelled zone, rounded half to even on the exact fraction
label_units AS (
  SELECT GEOID10, coalesce(COUNTY, 'Not Available') AS bCOUNTY,
         coalesce(SecField, 'Not Available') AS bSecField,
         coalesce(SecField2, 'Not Available') AS bSecField2,
         sum(edunits) AS juris_units
  FROM pu GROUP BY ALL
),
shares AS (
  SELECT j.GEOID10, j.bCOUNTY, j.bSecField, j.bSecField2,
         ((1000 * j.juris_units) // b.exdunits
          + CASE WHEN 2 * ((1000 * j.juris_units) % b.exdunits) > b.exdunits
                   OR (2 * ((1000 * j.juris_units) % b.exdunits) = b.exdunits
                       AND ((1000 * j.juris_units) // b.exdunits) % 2 = 1) THEN 1 ELSE 0 END
         ) / 1000.0 AS bs_rxHHpop
  FROM label_units j JOIN block_units b ON j.GEOID10 = b.GEOID10
  WHERE b.exdunits <> 0
),
frame4 AS (
  SELECT d.GEOID10,
         coalesce(d.COUNTY, 'Not Available') AS bCOUNTY,
         coalesce(d.SecField, 'Not Available') AS bSecField,
         coalesce(d.SecField2, 'Not Available') AS bSecField2,
         d.POP2010, d.HHP2010, d.GQ2010, d.HU2010, d.OHU2010,
         CASE WHEN shares.bs_rxHHpop IS NOT NULL THEN shares.bs_rxHHpop ELSE d.rxHHpop END AS rxHHpop,
         d.rxGQpop
  FROM frame3 d LEFT JOIN shares
    ON d.GEOID10 = shares.GEOID10
   AND coalesce(d.COUNTY, 'Not Available') = shares.bCOUNTY
   AND coalesce(d.SecField, 'Not Available') = shares.bSecField
   AND coalesce(d.SecField2, 'Not Available') = shares.bSecField2
),
-- group quarters: no parcels, hand picks on split blocks, single rows
gq_no_parcels AS (SELECT GEOID10 FROM profile WHERE (parcels IS NULL OR parcels = 0) AND GQ2010 > 0),
frame5 AS (
  SELECT d.* REPLACE (CASE WHEN g.GEOID10 IS NOT NULL THEN 1.0 ELSE d.rxGQpop END AS rxGQpop)
  FROM frame4 d LEFT JOIN gq_no_parcels g ON d.GEOID10 = g.GEOID10
),
gq_split AS (SELECT DISTINCT d.GEOID10 FROM frame5 d JOIN split_blocks ON d.GEOID10 = split_blocks.GEOID10 WHERE d.GQ2010 > 0),
picks AS (
  SELECT GEOID10, bCOUNTY, bSecField, bSecField2 FROM gq_picks
  WHERE gqyes = 1 AND GEOID10 IN (SELECT GEOID10 FROM gq_split)
),
frame6 AS (
  SELECT d.* REPLACE (CASE WHEN g.GEOID10 IS NOT NULL THEN 1.0 ELSE d.rxGQpop END AS rxGQpop)
  FROM frame5 d LEFT JOIN picks g
    ON d.GEOID10 = g.GEOID10 AND d.bCOUNTY = g.bCOUNTY AND d.bSecField = g.bSecField
   AND d.bSecField2 = g.bSecField2
),
gq_single AS (SELECT GEOID10 FROM frame6 WHERE GQ2010 > 0 GROUP BY GEOID10 HAVING count(*) = 1),
frame7 AS (
  SELECT d.* REPLACE (CASE WHEN g.GEOID10 IS NOT NULL THEN 1.0 ELSE d.rxGQpop END AS rxGQpop)
  FROM frame6 d LEFT JOIN gq_single g ON d.GEOID10 = g.GEOID10
)
SELECT GEOID10, bCOUNTY, bSecField, bSecField2, POP2010, HHP2010, GQ2010, HU2010, OHU2010,
       rxHHpop, rxGQpop, HHP2010 * rxHHpop AS splitblkHHpop, GQ2010 * rxGQpop AS splitblkGQpop
FROM frame7
