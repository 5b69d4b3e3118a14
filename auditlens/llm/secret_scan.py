"""Finding credentials in texts, with a random forest that removes false positives.

Candidates are long runs of key-like characters with a digit, parts of web
addresses that look like keys, passwords in connection strings, and whatever is
assigned to a name such as password or token, from 8 characters on. A random forest, trained on findings that people have labelled, looks at its length, its
changes between kinds of characters, how much of it a dictionary covers, the
path it was found in and the words around it, and gives the probability that
it is a credential and not a checksum, an identifier or a placeholder.

All of it runs as DataFrame operations; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What stands after =, : or a quote beside a word for credentials, up to a space or quote.
_ASSIGNED = (
    r"""(?<=[=:>"'`]\s{0,3})(?<=(?i:pass|pwd|secret|token|key|credential|auth|kennwort|contrase)[\wñ-]{0,12}"""
    r"""(?:["'`\])]{0,2}\s{0,3}[=:]{1,2}>?\s{0,3}["'`]?|\s{1,3}["'`]))[^\s"'`=:>][^\s"'`]{6,}[^\s"'`,;.)\]}]"""
)
# At least 16 characters between slashes of a web address, with a digit or capital.
_IN_ADDRESS = r"""(?<=/)(?<=://[^\s"'<>]{1,200}/)(?=[a-z_-]{0,64}[A-Z0-9])[A-Za-z0-9_:-]{16,}"""
# The password in scheme://user:password@host.
_IN_CONNECTION = r"""(?<=:)(?<=://[^\s:/@"'<>]{0,64}:)[^\s:/@"'<>]{6,}(?=@)"""
# At least 16 characters of keys, hashes and encoded bytes, with a digit among
# the first 64, not inside a longer name, address or path, and not the name of a value.
_KEY_LIKE = r"(?<![A-Za-z0-9_+/.@-])(?=[A-Za-z_+/-]{0,64}[0-9])[A-Za-z0-9_+/-]{16,}+(?!={1,2}[A-Za-z0-9_+/-])={0,2}"
CANDIDATE = f"{_ASSIGNED}|{_IN_CONNECTION}|{_IN_ADDRESS}|{_KEY_LIKE}"

CONTEXT_CHARS = 60
CONTEXT_WORDS = 3
HASHED_WORDS = 512

# Common words of prose, code and placeholders; keys made by machines hold none.
DICTIONARY = """
    about access account admin after again alpha also apple april august back base before beta blue book build cache change
    class client close code color come config count daily data date day december default demo down draft dummy each email
    enter error even example fake february field file find first font form friday from good great green group hello help here
    home house image index insert into item january july june just key know large last left level life light like line link
    list load local log long look make march master menu monday month more name never next none november now number october
    only open order over page part pass password people photo place plain point print private public query read release
    replace report right sample saturday second secret secure see september server service small some spring start state
    story summer sunday table take test text than that them then there thing think this thursday time title today token
    tuesday type under update user value version very water wednesday week what when white winter with word work world write
    year your
""".split()

_FEATURES = ("length", "changes", "digits", "capitals", "variety", "covered", "repeats", "signs")


def find_candidates(docs: DataFrame, text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate: all columns but the text, then ``start, value, before, after, path``.

    ``start`` counts characters from 0. NULL and empty texts have no
    candidates; repeated rows have theirs repeatedly.
    """
    others = [F.col(c) for c in docs.columns if c not in (text_col, "start", "value", "before", "after", "path")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.struct(*others).alias("_kept"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), text.alias("_text"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("_values"),
    ).filter(F.size("_values") > 0)
    between = found.withColumn("_between", F.split("_text", CANDIDATE)).withColumn("_row", F.monotonically_increasing_id())
    hits = F.transform(
        "_values",
        lambda value, at: F.struct(
            value.alias("value"),
            F.length(F.get("_between", at)).alias("skipped"),
            F.right(F.get("_between", at), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get("_between", at + 1), F.lit(CONTEXT_CHARS)).alias("after"),
        ),
    )
    rows = between.select("*", F.posexplode(hits).alias("_at", "_hit")).drop("_text", "_values", "_between").select("*", "_hit.*")
    passed = F.sum(F.col("skipped") + F.length("value")).over(Window.partitionBy("_row").orderBy("_at"))
    return rows.withColumn("start", passed - F.length("value")).select("_kept.*", "start", "value", "before", "after", "path")


def _features(candidates: DataFrame) -> DataFrame:
    """The candidates with the numbers and words that the forest looks at."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    kinds = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    longest_first = "|".join(sorted(DICTIONARY, key=lambda w: (-len(w), w)))
    near: list[tuple[str, Column]] = [
        ("before", F.slice(F.reverse(_words("before")), 1, CONTEXT_WORDS)),
        ("after", F.slice(_words("after"), 1, CONTEXT_WORDS)),
        ("path", _words("path")),
    ]
    tagged = [_tagged(tag, words) for tag, words in near]
    return candidates.withColumns(
        {
            "length": size.cast("double"),
            "changes": share(kinds),
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
            "covered": 1 - F.length(F.regexp_replace(F.lower(value), longest_first, "")) / size,
            "repeats": share(r"(.)(?=\1)"),
            "signs": share("[^A-Za-z0-9]"),
            "words": F.concat(*tagged),
        }
    )


def _tagged(tag: str, words: Column) -> Column:
    """The words with the place they come from in front."""
    return F.transform(words, lambda word: F.concat(F.lit(f"{tag} "), word))


def _words(column: str) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit("[a-z]+"), F.lit(0))


def fit_secret_filter(labelled: DataFrame, trees: int = 40, depth: int = 8, seed: int = 7) -> PipelineModel | None:
    """A random forest over labelled findings: ``value, before, after, path, is_secret``.

    None when the labels do not hold both kinds.
    """
    labelled = _features(labelled.filter("value is not null and is_secret is not null")).withColumn("label", F.col("is_secret").cast("double"))
    if labelled.select("label").distinct().count() < 2:
        return None
    steps = [
        HashingTF(inputCol="words", outputCol="hashed", numFeatures=HASHED_WORDS, binary=True),
        VectorAssembler(inputCols=[*_FEATURES, "hashed"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.2", seed=seed),
    ]
    return Pipeline(stages=steps).fit(labelled)


def scan_secrets(
    docs: DataFrame, forest: PipelineModel | None, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """Every candidate of every text: ``doc_id, start, length, shown, probability, is_secret``.

    ``shown`` holds the first quarter, four characters at most, so that the
    report leaks nothing. Without a forest all candidates count as secrets.
    Other columns are ignored, whatever their names.
    """
    found = find_candidates(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(path_col).alias("source")))
    if forest is None:
        found = found.withColumn("probability", F.lit(1.0))
    else:
        found = forest.transform(_features(found).drop("label")).withColumn("_p", vector_to_array("probability")[1]).drop("probability")
        found = found.withColumnRenamed("_p", "probability")
    return found.select(
        "doc_id", "start", F.length("value").alias("length"), F.left("value", F.least(F.lit(4), F.expr("length(value) div 4").cast("int"))).alias("shown"),
        "probability", (F.col("probability") >= 0.5).alias("is_secret"),
    )
