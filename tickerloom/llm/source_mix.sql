-- The words taken of each document when sources weigh 5, 2, 1, ... and stop at three epochs.
WITH RECURSIVE sized AS (
    SELECT doc_id, source, md5('0:' || doc_id) AS draw,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), reshared (level) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT sum(if(weight * level >= 3 * source_size, -2, 1) * source_size)
           / sum(weight) FILTER (weight * level < 3 * source_size)
    FROM reshared, sources
    GROUP BY level
), targets AS (
    SELECT source, source_size,
           least(3 * source_size, weight * level) AS target,
           round(round(target, 3))::BIGINT AS budget
    FROM sources, (SELECT max(level) AS level FROM reshared)
), placed AS (
    SELECT *, sum(size) OVER (PARTITION BY source ORDER BY draw) - size AS words_before FROM sized
)
SELECT doc_id, size, source_size, target,
       list_sum([
           least(size, greatest(budget - epoch * source_size - words_before, 0))
           FOR epoch IN range(3)
       ])::BIGINT AS taken,
       placed.source
FROM placed JOIN targets ON placed.source IS NOT DISTINCT FROM targets.source
