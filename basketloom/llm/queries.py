"""Named queries that run each operator with its production settings on a directory of tables.

Where a query can be expressed in plain SQL, the adjacent `NAME_SQL` constant holds the DuckDB equivalent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm import bpe, language, packing, spelling
from basketloom.llm.collocations import mine_collocations
from basketloom.llm.corpus import read_documents, read_embeddings
from basketloom.llm.embedding_dedup import find_near_duplicate_vectors
from basketloom.llm.exact_dedup import find_duplicates
from basketloom.llm.jaccard import JaccardJoin, SimilaritySettings
from basketloom.llm.mixing import CorpusMix, assign_cyclic_weights
from basketloom.llm.pretokens import resolve_tokenizer_path
from basketloom.llm.quality import QualityClassifier
from basketloom.llm.substring_dedup import remove_repeated_passages
from basketloom.llm.suffix_dedup import remove_repeated_bytes
from basketloom.llm.token_counts import count_tokens

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (5, 2, 1)
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANK_FILE))
    encoded = bpe.encode(read_documents(spark, sf_dir), ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "ids",
    )
    return bpe.decode(encoded, ranks).selectExpr(
        "* EXCEPT (decoded)", "sha2(decoded, 256) AS decoded_sha256"
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training the profiles on two thirds of the corpus and holding out the rest."""
    docs = read_documents(spark, sf_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents too long for one training sequence."""
    counts = count_tokens(
        read_documents(spark, sf_dir), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and `kept` flag, using a classifier trained on the unlabelled corpus."""
    docs = read_documents(spark, sf_dir)
    return QualityClassifier.fit(docs).classify(docs)


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the largest doc_id with identical text, ignoring ASCII case."""
    return find_duplicates(read_documents(spark, sf_dir), keep="largest")


EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW equal AS (PARTITION BY content)
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix, with source weights cycling 5, 2, 1."""
    docs = read_documents(spark, sf_dir)
    report = CorpusMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()
    return report.withColumn(
        "shards", F.array_join(F.col("shards").cast("array<string>"), " ")
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking texts with a Jaccard similarity of at least 0.75 on five-word shingles."""
    return JaccardJoin(
        read_documents(spark, sf_dir), SimilaritySettings(shingle_words=5, percent=75)
    ).classes()


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links and cluster, linking same-label vectors with a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(read_embeddings(spark, sf_dir), threshold=0.93)


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing all but the first occurrence of every 100-byte substring."""
    return remove_repeated_bytes(read_documents(spark, sf_dir), length=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing all occurrences of every duplicated 35-word passage."""
    return remove_repeated_passages(
        read_documents(spark, sf_dir), window=35
    ).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map words with at least five letters and three occurrences to a far more frequent word they may misspell."""
    return spelling.group_variants(
        spelling.extract_words(read_documents(spark, sf_dir), min_length=5)
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2,000 phrases of two to five words, ranked by observed over expected frequency."""
    return mine_collocations(read_documents(spark, sf_dir))


COLLOCATIONS_SQL = r"""
WITH texts AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM texts),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f, string_split(phrase, ' ') AS words
    FROM (SELECT lang, unnest(list_transform(
                     range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
          FROM pieces, range(1, 6) AS sizes(size))
    GROUP BY lang, phrase HAVING count(*) >= 100),
absorbed AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, f
    FROM counts, range(1, 6) AS firsts(i), range(1, 6) AS lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, rest.f AS r, n,
           (1000 * c.f::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN absorbed USING (lang, phrase, f)) c
    JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(c.words[:k], ' ')
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = array_to_string(c.words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.chunk_documents(
        read_documents(spark, sf_dir),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        SEQUENCE_TOKENS,
    )
    return packing.pack_sequences(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), SEQUENCE_TOKENS
    )
