"""Finding leaked credentials, with a random forest that removes false positives.

Any long run of key-like characters with a digit in it is a candidate.  Its
features are its length, how often its characters change class, how much of it
common word pieces cover, whether it is part of a path or address, and whether
the words beside it (1) or its own name (2) speak of credentials.  A random forest trained on labelled
findings turns them into the probability that the candidate is a secret.

When no labelled findings are given, candidates whose form alone settles the
matter label themselves: issued keys and values assigned to a credential's name
are secrets, also within addresses; other addresses, file names and dates are not,
unless they look like a key and stand beside such words.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pampa.llm.words import text_key
from pampa.operators.joins import bounded_broadcast
from pampa.session import read_table

# Labelled findings a forest is fitted on, at most.
MAX_TRAINING_ROWS = 20_000
TREES, DEPTH, SEED = 20, 6, 17
MASK = "[secret]"

# A whole run of key characters with a digit in it; what follows a "scheme://" starts anew, and "=" ends only a last run.
_KEY = (r"(?:(?<![A-Za-z0-9+/_-])(?!(?<=:)//)|(?<=://))(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+"
        r"(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
# Quotes, brackets and list separators divide a word into items, such as the names and values of JSON.
_ITEM = r"[^\"'`<>(){}\[\],;|\\]+"
_CREDENTIAL_WORD = r"(?i)(passw|pwd|secret|token|api_?-?key|credential|auth(?!ors?(?![a-z]))|private)"
_ISSUED_KEY = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abp]-[0-9A-Za-z-]{10,}|AIza[0-9A-Za-z_-]{35})$"
# Its own name, as in "access_token=", ends a value's lead.
_CREDENTIAL_NAME = _CREDENTIAL_WORD + "[A-Za-z0-9_-]*[=:]+$"
# The password, or else the only name, before the host of an address.
_LOGIN = r"://(?:[^/?#@:]*+:)?([^/?#@]*+)@"
# Parts of a path are words; those of a key that happens to hold slashes mix their letters.
_PART = r"(?:[a-z0-9._~-]*+(?:[A-Z][a-z0-9._~-]++)*+|[A-Z0-9._-]++)"
_ADDRESS = rf"://|@[A-Za-z0-9]|(?:^|[=:])(?=/|[^/]*+/[^/]*+/)(?:{_PART}/)++{_PART}[.:!?]*$|\.(com|org|net|html?|pdf|png|jpe?g|txt|json)\b"
# Frequent letter groups of the languages' common words and of file names.
_WORD_PIECE = (r"(?i)(tion|ment|ing|the|and|ent|ion|for|que|los|las|les|des|der|die|das|sch|ung|ich|est|ver|con|"
               r"por|una|pour|dans|avec|index|image|file|page|user|mail|www|com|html|data|test|version)")
FEATURES = ["length", "transitions", "digits", "distinct_chars", "dictionary", "in_path", "assigned", "credential_words"]


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(F.length(whole), F.lit(1))


def find_candidates(documents: DataFrame, keep: list[str]) -> DataFrame:
    """One row per candidate: ``keep``, ``text_key``, its ``word`` position, ``value`` and the ``FEATURES``.

    A white-space separated word has one for every key-like run in it, each with the
    text since the one before as its lead.  Null and empty texts have none.
    """
    words = documents.where(F.col("text").rlike(_KEY)).select(
        *keep, text_key(F.col("text")).alias("text_key"), F.split("text", r"[\x20\x09-\x0D]+").alias("_words"))
    near = F.transform("_words", lambda w, i: F.when(w.rlike(_KEY), F.struct(
        i.alias("word"), F.regexp_extract_all(w, F.lit(_ITEM), F.lit(0)).alias("items"),
        F.concat_ws(" ", F.get("_words", i - 2), F.get("_words", i - 1), F.get("_words", i + 1)).rlike(_CREDENTIAL_WORD).alias("beside"))))
    found = words.select(*keep, "text_key", F.explode(F.array_compact(near)).alias("c")).select(*keep, "text_key", "c.*")
    item = F.transform("items", lambda t, i: F.when(t.rlike(_KEY), F.struct(
        t.alias("item"), F.concat_ws("", F.get("items", i - 2), F.get("items", i - 1)).alias("before"))))
    found = found.select(*keep, "text_key", "word", "beside", F.explode(F.array_compact(item)).alias("c")).select(
        *keep, "text_key", "word", "beside", "c.*")
    # Only short columns are repeated for each candidate, so that a long word full of them stays cheap.
    pieces = [F.regexp_extract_all("item", F.lit(f"(?s)(.*?)({_KEY})"), F.lit(group)) for group in (1, 2)]
    found = found.select(*keep, "text_key", "word", "beside", "before", F.col("item").rlike(_ADDRESS).alias("in_path"),
                         F.regexp_extract("item", _LOGIN, 1).alias("_login"), pieces[0].alias("_gaps"), pieces[1].alias("_values"))
    each = F.transform("_values", lambda v, i: F.struct(
        v.alias("value"), F.contains("_login", v).alias("login"), F.concat(F.when(i == 0, F.col("before")).otherwise(F.get("_values", i - 1)), F.get("_gaps", i)).alias("lead")))
    found = found.select(*keep, "text_key", "word", "beside", "in_path", F.explode(each).alias("c")).select(
        *keep, "text_key", "word", "beside", "in_path", "c.*")
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    return found.withColumns({
        "length": F.length("value").cast("double"),
        "transitions": _share(F.length(classes) - 1, F.col("value")),
        "digits": _share(F.length(F.regexp_replace("value", "[^0-9]", "")), F.col("value")),
        "distinct_chars": _share(F.size(F.array_distinct(F.split("value", ""))), F.col("value")),
        "dictionary": 1 - _share(F.length(F.regexp_replace("value", _WORD_PIECE, "")), F.col("value")),
        "in_path": F.col("in_path").cast("double"),
        "assigned": F.col("lead").rlike("[=:]$").cast("double"),
        "credential_words": F.when(F.col("login") | F.col("lead").rlike(_CREDENTIAL_NAME), 2.0).otherwise(
            (F.col("beside") | F.col("lead").rlike(_CREDENTIAL_WORD)).cast("double")),
    }).drop("beside", "lead", "login")


def self_labelled(candidates: DataFrame) -> DataFrame:
    """The candidates whose form settles their ``label``: 1 for a secret, 0 for none."""
    words = F.col("credential_words")
    key_like = (F.col("digits") > 0.15) & (F.col("dictionary") < 0.5)
    secret = F.col("value").rlike(_ISSUED_KEY) | (key_like & ((words == 2) | ((words > 0) & (F.col("in_path") == 0))))
    plain = (F.col("in_path") > 0) | (F.col("dictionary") > 0.6) | F.col("value").rlike(r"^[0-9]{1,4}([-/_][0-9]{1,4})+$") | (
        F.col("value").rlike(r"^[+0-9-]+$"))
    harmless = plain & ((words == 0) | ((words == 1) & ~key_like))
    return candidates.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where(F.col("label").isNotNull())


def score_candidates(candidates: DataFrame, labelled: DataFrame | None = None,
                     max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``candidates`` with ``score``, the forest's probability that each is a secret.

    ``labelled`` has the ``FEATURES`` and ``label``; by default the candidates label
    themselves.  The forest is fitted on at most ``max_training_rows`` of them, those
    first in a hash order.  If they don't hold both labels there is nothing to learn
    from: every candidate then gets the one label's score, or 0.5 without any.
    """
    known = (self_labelled(candidates) if labelled is None else labelled).select(*FEATURES, "label")
    known = known.orderBy(F.xxhash64(*FEATURES, "label"), *FEATURES, "label").limit(max_training_rows).checkpoint()
    labels = sorted(r["label"] for r in known.select("label").distinct().collect())
    if len(labels) < 2:
        return candidates.withColumn("score", F.lit(labels[0] if labels else 0.5))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", probabilityCol="_probability",
                                    rawPredictionCol="_raw", predictionCol="_predicted", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    scored = forest.fit(vectors.transform(known)).transform(vectors.transform(candidates))
    return scored.withColumn("score", vector_to_array("_probability")[1]).drop("_features", "_raw", "_probability", "_predicted")


def mask_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``documents`` with every secret in their texts replaced by ``MASK``; all rows and other columns stay."""
    candidates = find_candidates(documents, []).checkpoint()
    secrets = score_candidates(candidates, labelled).where("score >= 0.5").groupBy(F.col("text_key").alias("_leak")).agg(
        F.collect_set("value").alias("_secrets")).checkpoint()
    found = documents.join(bounded_broadcast(secrets), text_key(F.col("text")) == F.col("_leak"), "left")
    # Longer values first, so that one which holds another is masked whole.
    ordered = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))
    masked = F.aggregate(ordered, F.col("text"), lambda text, secret: F.replace(text, secret, F.lit(MASK)))
    return found.withColumn("text", F.coalesce(masked, F.col("text"))).select(*documents.columns)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every key-like value in the ``documents`` table, partly hidden, with its probability of being a secret."""
    candidates = find_candidates(read_table(spark, sf_dir, "documents"), ["doc_id"]).checkpoint()
    return score_candidates(candidates).select(
        "doc_id", "word", F.concat(F.substring("value", 1, 4), F.lit("...")).alias("preview"), F.sha2("value", 256).alias("value_sha256"),
        "score", (F.col("score") >= 0.5).alias("is_secret"))
