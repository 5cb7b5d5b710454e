-- BM25 (k1 = 1.2, b = 0.75) top ten documents for every benchmark query.
WITH dt AS (SELECT doc_id, regexp_extract_all(COALESCE(text, ''), '[\p{L}\p{Nd}]+') AS toks FROM documents),
d AS (SELECT doc_id, list_transform(toks, lambda x: lower(x)) AS toks, len(toks) AS dl FROM dt),
st AS (SELECT COUNT(*) AS n, AVG(dl) AS avgdl FROM d),
p AS (SELECT doc_id, dl, term, COUNT(*) AS tf FROM (SELECT doc_id, dl, unnest(toks) AS term FROM d) GROUP BY ALL),
df AS (SELECT term, COUNT(*) AS df FROM p GROUP BY term),
q AS (SELECT DISTINCT item_id, unnest(list_transform(regexp_extract_all(COALESCE(text, ''), '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS term FROM benchmark),
s AS (SELECT q.item_id, p.doc_id,
             SUM(CAST(ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2
                 / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / st.avgdl)) AS DECIMAL(38,18))) AS score
      FROM q JOIN p ON q.term = p.term JOIN df ON df.term = q.term CROSS JOIN st GROUP BY 1, 2)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, CAST(score AS DOUBLE) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM s WHERE score > 0)
WHERE rank <= 10
