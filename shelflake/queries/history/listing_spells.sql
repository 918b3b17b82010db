WITH facts AS @dated_facts@,
marked AS (
    SELECT *, lag(snapshot_no) OVER (PARTITION BY brand, id ORDER BY dwid) IS DISTINCT FROM snapshot_no - 1 AS starts
    FROM facts
), spells AS (
    SELECT brand, id, spell_no, min(seen) AS start_date, max(seen) AS end_date, count(*) AS snapshots,
           max(snapshot_no) + 1 AS snapshot_no
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY brand, id ORDER BY dwid) AS spell_no FROM marked)
    GROUP BY brand, id, spell_no
)
SELECT brand, id, CAST(spell_no AS INTEGER) AS spell_no, start_date, end_date, snapshots, seen AS gone_on
FROM spells LEFT JOIN (SELECT DISTINCT brand, snapshot_no, seen FROM facts) USING (brand, snapshot_no)
