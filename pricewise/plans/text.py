"""Description jobs: normalisation, stop words, lemmas, vocabulary and sequences.

Every job reads the description of the distinct listings of both sides, one
row per (sell_id, sample).  Descriptions are processed whole, however long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.text import normalize_text
from pricewise.models.sequences import SequenceEncoder, SequenceEncoderModel
from pricewise.operators.splitting import TRAIN, with_split
from pricewise.operators.text import (encode_sequences, keep_rank_band, lemmatize,
                                      remove_stopwords, vocabulary)
from pricewise.session import cut_lineage, run_dir
from pricewise.sources.tables import listings_by_key, read_table

KEYS = ["sell_id", "sample"]
# First appearance reads unlabelled (sample 0) before labelled rows, then by id.
FIRST_ORDER = ["sample", "sell_id"]


def _descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings_by_key(spark, tables_dir, ["description"])


def normalized_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _descriptions(spark, tables_dir).select(
        *KEYS, normalize_text("description").alias("text"))


def normalized_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions without punctuation and digits, lower-cased, spaces collapsed,
    runs of three or more equal characters squeezed to one."""
    return normalized_frame(spark, tables_dir)


# DuckDB has no regex backreferences: the run squeeze drops a character that
# repeats its predecessor and is part of a run of three or more.
_NORMALIZED_CTE = r"""
d AS (
  SELECT sell_id, 1 AS sample, description FROM (SELECT DISTINCT * FROM train_listings)
  UNION ALL SELECT sell_id, 0, description FROM (SELECT DISTINCT * FROM test_listings)),
s AS (SELECT sell_id, sample, trim(regexp_replace(lower(regexp_replace(description,
        '[^\p{L}\p{N}_\s]|[0-9]', ' ', 'g')), ' +', ' ', 'g'), ' ') AS t FROM d),
n AS (SELECT sell_id, sample, CASE WHEN t IS NULL THEN NULL ELSE array_to_string(list_filter(c,
        lambda x, i: NOT (i > 1 AND x = c[i - 1] AND (coalesce(x = c[i + 1], false) OR (i > 2 AND x = c[i - 2])))), '')
        END AS text
      FROM (SELECT *, string_split(t, '') AS c FROM s))
"""

NORMALIZED_DESCRIPTIONS_SQL = "WITH " + _NORMALIZED_CTE + "SELECT sell_id, sample, text FROM n"


def stopword_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    stop = read_table(spark, tables_dir, "stop_words")
    return remove_stopwords(normalized_frame(spark, tables_dir), "text", stop)


def descriptions_without_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised descriptions without stop words and words under three characters."""
    return stopword_frame(spark, tables_dir)


_STOPWORD_CTE = _NORMALIZED_CTE + r""",
w AS (SELECT sell_id, sample, unnest(generate_series(1, len(a))) AS pos, unnest(a) AS word
      FROM (SELECT sell_id, sample, regexp_split_to_array(text, '\s+') AS a FROM n
            WHERE text IS NOT NULL)),
k AS (SELECT * FROM w WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words)),
sw AS (SELECT n.sell_id, n.sample, CASE WHEN n.text IS NULL THEN NULL
         ELSE coalesce(string_agg(k.word, ' ' ORDER BY k.pos), '') END AS text
       FROM n LEFT JOIN k ON n.sell_id = k.sell_id AND n.sample = k.sample
       GROUP BY n.sell_id, n.sample, n.text)
"""

DESCRIPTIONS_WITHOUT_STOPWORDS_SQL = "WITH " + _STOPWORD_CTE + "SELECT sell_id, sample, text FROM sw"


def lemmatized_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    lemma_forms = read_table(spark, tables_dir, "lemma_forms")
    return lemmatize(stopword_frame(spark, tables_dir), "text", lemma_forms)


def lemmatized_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-word-free descriptions with every known word form replaced by its lemma."""
    return lemmatized_frame(spark, tables_dir)


_LEMMA_CTE = _STOPWORD_CTE + r""",
lf AS (SELECT form, arg_min(lemma, (priority, lemma)) AS lemma FROM lemma_forms GROUP BY form),
lw AS (SELECT sell_id, sample, unnest(generate_series(1, len(a))) AS pos, unnest(a) AS word
       FROM (SELECT sell_id, sample, string_split(text, ' ') AS a FROM sw
             WHERE text IS NOT NULL AND text <> '')),
lm AS (SELECT sw.sell_id, sw.sample, CASE WHEN sw.text IS NULL THEN NULL
         ELSE coalesce(string_agg(coalesce(lf.lemma, lw.word), ' ' ORDER BY lw.pos), '') END AS text
       FROM sw LEFT JOIN lw ON sw.sell_id = lw.sell_id AND sw.sample = lw.sample
       LEFT JOIN lf ON lw.word = lf.form
       GROUP BY sw.sell_id, sw.sample, sw.text)
"""

LEMMATIZED_DESCRIPTIONS_SQL = "WITH " + _LEMMA_CTE + "SELECT sell_id, sample, text FROM lm"


def cleaned_descriptions(spark: SparkSession, tables_dir: str, low: int = 100,
                         high: int = 5000) -> DataFrame:
    """The full cleaner: lemmatised descriptions without words ranked outside [low, high].

    The lemmatised texts feed both the ranking and the filter, so they are
    materialised once (a reliable checkpoint) instead of being computed twice.
    """
    lem = cut_lineage(lemmatized_frame(spark, tables_dir))
    vocab = vocabulary(lem, "text", FIRST_ORDER, top=high)
    return keep_rank_band(lem, "text", vocab, low, high)


def description_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every description token with its count and frequency rank."""
    return vocabulary(_descriptions(spark, tables_dir), "description", FIRST_ORDER)


_TOKEN_FILTERS_SQL = "'!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~' || chr(9) || chr(10)"


def _tokens_cte(source: str, text: str, n: str = "") -> str:
    return f"""
tk{n} AS (SELECT sell_id, sample, unnest(generate_series(1, len(a))) AS pos, unnest(a) AS token
       FROM (SELECT sell_id, sample, list_filter(string_split(translate(lower(coalesce({text}, '')),
               {_TOKEN_FILTERS_SQL}, repeat(' ', 34)), ' '), lambda x: x <> '') AS a FROM {source})),
vc{n} AS (SELECT token, count(*) AS count, min((sample, sell_id, pos)) AS first FROM tk{n} GROUP BY token),
vr{n} AS (SELECT token, count, CAST(row_number() OVER (ORDER BY count DESC, first) AS INTEGER) AS rank
       FROM vc{n})
"""


_DOCS_CTE = """
d AS (
  SELECT sell_id, 1 AS sample, description FROM (SELECT DISTINCT * FROM train_listings)
  UNION ALL SELECT sell_id, 0, description FROM (SELECT DISTINCT * FROM test_listings)),
"""

DESCRIPTION_VOCABULARY_SQL = "WITH " + _DOCS_CTE + _tokens_cte("d", "description") + \
    "SELECT token, count, rank FROM vr"


def description_sequences(spark: SparkSession, tables_dir: str, length: int = 256,
                          max_rank: int = 100000, vocab_dir: str | None = None) -> DataFrame:
    """Each description as the last ``length`` word ranks, left-padded with 0.

    The vocabulary (token, count, rank) is written as Parquet below the shared
    folder (or ``vocab_dir``); the sequences use the written table.
    """
    docs = _descriptions(spark, tables_dir)
    vocab = vocabulary(docs, "description", FIRST_ORDER)
    path = vocab_dir or run_dir(spark, "description_vocabulary")
    vocab.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    return encode_sequences(docs, "description", written, length, max_rank)


def cleaned_description_sequences(spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float = 0.13,
                                  out_dir: str | None = None) -> DataFrame:
    """Each cleaned description as word ranks, ranked on the training listings only.

    The fitted encoder, with its ``vocabulary/`` table, is saved below
    ``out_dir`` or the shared folder and read back, as a later run would, so a
    description of the holdout or the test side changes no other sequence.
    """
    docs = cut_lineage(lemmatized_frame(spark, tables_dir))  # fitted and encoded from the same texts
    train = with_split(docs, seed=seed, fraction=fraction).where(F.col("split") == TRAIN)
    path = out_dir or run_dir(spark, "sequence_encoder")
    SequenceEncoder(inputCol="text", outputCol="token_ids").fit(train).write().overwrite().save(path)
    return SequenceEncoderModel.load(path).transform(docs).select(*KEYS, "token_ids")


CLEANED_DESCRIPTIONS_SQL = "WITH " + _LEMMA_CTE + "," + _tokens_cte(
    "lm", "text") + r""",
cw AS (SELECT sell_id, sample, unnest(generate_series(1, len(a))) AS pos, unnest(a) AS word
       FROM (SELECT sell_id, sample, string_split(text, ' ') AS a FROM lm
             WHERE text IS NOT NULL AND text <> '')),
ck AS (SELECT cw.* FROM cw LEFT JOIN vr ON cw.word = vr.token
       WHERE contains(cw.word, '_') OR (vr.rank BETWEEN 100 AND 5000))
SELECT lm.sell_id, lm.sample, CASE WHEN lm.text IS NULL THEN NULL
  ELSE coalesce(string_agg(ck.word, ' ' ORDER BY ck.pos), '') END AS text
FROM lm LEFT JOIN ck ON lm.sell_id = ck.sell_id AND lm.sample = ck.sample
GROUP BY lm.sell_id, lm.sample, lm.text
"""

DESCRIPTION_SEQUENCES_SQL = "WITH " + _DOCS_CTE + _tokens_cte("d", "description") + r""",
sq AS (SELECT tk.sell_id, tk.sample, list(vr.rank ORDER BY tk.pos) AS ids
       FROM tk JOIN vr ON tk.token = vr.token WHERE vr.rank < 100000
       GROUP BY tk.sell_id, tk.sample)
SELECT d.sell_id, d.sample,
  list_concat(list_transform(range(256), lambda x: 0), coalesce(sq.ids, []))[-256:] AS token_ids
FROM d LEFT JOIN sq ON d.sell_id = sq.sell_id AND d.sample = sq.sample
"""

_IS_TRAINING_SQL = "sample = 1 AND ('0x' || substr(md5('42:' || CAST(sell_id AS VARCHAR)), 1, 8))::BIGINT % 10000 >= 1300"

CLEANED_DESCRIPTION_SEQUENCES_SQL = "WITH " + _LEMMA_CTE + f",lt AS (SELECT * FROM lm WHERE {_IS_TRAINING_SQL})," \
    + _tokens_cte("lt", "text") + r""",
cw AS (SELECT sell_id, sample, unnest(generate_series(1, len(a))) AS pos, unnest(a) AS word
       FROM (SELECT sell_id, sample, string_split(text, ' ') AS a FROM lm WHERE text <> '')),
ct AS (SELECT sell_id, sample, string_agg(word, ' ' ORDER BY pos) AS text FROM cw LEFT JOIN vr ON cw.word = vr.token
       WHERE vr.rank IS NULL OR vr.rank BETWEEN 100 AND 5000 GROUP BY sell_id, sample)""" \
    + f",cl AS (SELECT * FROM ct WHERE {_IS_TRAINING_SQL})," + _tokens_cte("cl", "text", "2") + "," \
    + _tokens_cte("ct", "text", "3") + r""",
sq AS (SELECT tk3.sell_id, tk3.sample, list(vr2.rank ORDER BY tk3.pos) AS ids
       FROM tk3 JOIN vr2 ON tk3.token = vr2.token WHERE vr2.rank < 100000 GROUP BY tk3.sell_id, tk3.sample)
SELECT lm.sell_id, lm.sample,
  list_concat(list_transform(range(256), lambda x: 0), coalesce(sq.ids, []))[-256:] AS token_ids
FROM lm LEFT JOIN sq ON lm.sell_id = sq.sell_id AND lm.sample = sq.sample
"""
