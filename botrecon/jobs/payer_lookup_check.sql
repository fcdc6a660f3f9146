b AS (SELECT process, bot_name FROM sources WHERE variant = 'bundling'),
pt AS (SELECT p.*, count(*) OVER (PARTITION BY p.payer) AS n FROM payer_tools p)
SELECT pt.payer, pt.coding_tool, pt.bot_name,
  CASE WHEN pt.n > 1 THEN 'repeated_payer'
       WHEN pt.coding_tool NOT IN (SELECT process FROM b) OR pt.coding_tool IS NULL THEN 'unknown_tool'
       WHEN pt.bot_name IS DISTINCT FROM (SELECT min(bot_name) FROM b WHERE b.process = pt.coding_tool) THEN 'bot_mismatch' END AS rule
FROM pt
WHERE (pt.n > 1 OR pt.coding_tool NOT IN (SELECT process FROM b) OR pt.coding_tool IS NULL
  OR pt.bot_name IS DISTINCT FROM (SELECT min(bot_name) FROM b WHERE b.process = pt.coding_tool))
