"""Finding secrets in documents, with a random forest that removes false positives.

Candidates are long runs of key characters, and whatever is assigned to a word such as
"password". A forest judges each by its length,
its changes between kinds of characters, how much of it dictionary words cover, whether it
is part of a path, and the words beside it. It learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.inputs import DOCUMENT_COLUMNS, read_table

#: Words that name a credential.
CREDENTIAL_WORD = r"(?:pass(?:word|wd|phrase)?|pwd|secret|token|credential|auth(?!or(?!i[sz]))\w{0,12}|bearer|(?:api|access|private|secret)[ _-]?key)"
#: A value of at least 6 characters that follows such a word and = or :, up to white space, a quote or a closing mark.
ASSIGNED = rf"""(?<=[=:]>?\s{{0,2}}["'`]?)(?<=(?i:{CREDENTIAL_WORD})["'`]?\s{{0,2}}[=:]{{1,2}}>?\s{{0,2}}["'`]?)(?!(?i:bearer|basic|digest)\s)[^\s"'`<>=:][^\s"'`<>]{{4,}}[^\s"'`<>.,;:?)\]}}]"""
#: A whole run of at least 12 key characters with a digit, or an access key id of capitals only.
KEY = r"(?<![\p{L}0-9_+/-])(?=A[KS]IA[A-Z]{16}|[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+={0,2}"
CANDIDATE = f"{ASSIGNED}|{KEY}"
#: Characters of text kept on each side of a candidate.
BESIDE = 40

#: Words whose presence in a value speaks for an identifier or a placeholder.
DICTIONARY = """
    account address admin apple array asset author backup banana base branch build button cache change client code color
    column config content count customer data date default demo detail document dummy email error event example fake field
    file final first folder font form function global green group hello here home icon image index info input insert item
    label last letter library line link list local login main manager master message model module monday month my name
    network node number object option order page panel part password path person phone picture place plain point primary
    private process product profile project public query record release report request resource response result sample
    screen script second secret section select server service session setting simple size source start state static status
    string style summary system table target temp template test text theme time title token total type update upload user
    value variable version video view week widget window word world year your
""".split()

#: Words beside a value that speak for a credential, and for a harmless identifier.
CREDENTIAL = rf"(?i){CREDENTIAL_WORD}\W*$"
HARMLESS = r"(?i)\b(commit|revision|sha\d*|md5|checksum|digest|etag|hash|uuid|guid|build|version|order|invoice|isbn|phone|tel|id|serial)\W*$"


def features() -> dict[str, Column]:
    """What the forest judges a finding by, from its value, kinds, before, after and path."""
    return {
        "length": F.length("value"),
        "changes": F.length(F.regexp_replace("kinds", r"(.)\1+", "$1")) / F.length("value"),
        "digits": F.length(F.regexp_replace("kinds", "[^0]", "")) / F.length("value"),
        "capitals": F.length(F.regexp_replace("kinds", "[^A]", "")) / F.length("value"),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / F.length("value"),
        "hexadecimal": F.col("value").rlike("^[0-9a-fA-F-]+$").cast("int"),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower("value"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / F.length("value"),
        "plain_words": F.col("value").rlike(r"^\p{L}?\p{Ll}++(?:[._/-]\p{Ll}++)*+\W*+$").cast("int"),
        "code": F.col("value").rlike(r"^[$%]?[{(]|^\$\w+$|\w[(\[]|://").cast("int"),
        "in_path": (F.contains("value", F.lit("/")) | F.col("before").rlike(r"[/.]$")).cast("int"),
        "sample_path": F.coalesce(F.col("path").rlike(r"(?i)\b(tests?|examples?|samples?|docs|fixtures?)\b").cast("int"), F.lit(0)),
        "credential_before": F.col("before").rlike(CREDENTIAL).cast("int"),
        "harmless_before": F.col("before").rlike(HARMLESS).cast("int"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("int"),
        "quoted_after": F.col("after").rlike("^[\"']").cast("int"),
        "known_prefix": F.col("value").rlike("^(AKIA|ASIA|ghp_|gho_|glpat-|sk_live_|xox[abp]-|AIza|npm_)").cast("int"),
    }


def with_features(findings: DataFrame) -> DataFrame:
    """Add the features of findings (value, before, after, path)."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]", "0"), "[A-Z]", "A"), "[a-z]", "a"), "[^0aA]", "-")
    return findings.withColumn("kinds", kinds).select("*", *(f.cast("double").alias(f"f_{name}") for name, f in features().items()))


def template_findings(spark: SparkSession, each: int = 150) -> DataFrame:
    """Labelled findings made from templates: label 1 for the shapes of credentials, 0 for look-alikes.

    The values are digests of running numbers; none was ever in use.
    """
    rows = spark.range(each, numPartitions=1).select(F.sha2(F.col("id").cast("string"), 512).alias("hex"), F.base64(F.unhex(F.sha2(F.concat(F.lit("b"), "id"), 512))).alias("b64"), "id")
    hexa, b64 = F.col("hex"), F.regexp_replace("b64", "[+/=]", "x")
    letters = F.upper(F.translate(b64, "0189", "QRST"))
    word = lambda i: F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.conv(F.substring(hexa, i, 4), 16, 10).cast("int") % len(DICTIONARY)) + 1)
    number = F.substring(F.translate(hexa, "abcdef", "123456"), 1, 14)
    lower, mixed = F.translate(hexa, "0123456789", "ghiklmnoprst"[:10]), F.translate(b64, "0123456789", "GhKmPqRtWz")
    join = lambda *parts: F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts))
    shapes = [
        (1, "password=", F.substring(hexa, 1, 18), " "), (1, 'token = "', F.substring(hexa, 3, 40), '" '), (1, "", join("AKIA", F.substring(letters, 1, 14), "2X"), " "),
        (1, "is ", join("AKIA", F.substring(letters, 9, 15), "7"), "."), (1, 'secret: "', F.substring(b64, 1, 40), '"'), (1, "api_key=", F.substring(b64, 5, 32), " "),
        (1, "export TOKEN=", join("ghp_", F.substring(b64, 1, 36)), " "), (1, "Authorization: Bearer ", F.substring(b64, 1, 64), " "), (1, "pwd: ", F.substring(b64, 7, 16), ","),
        (1, "password=", join(F.substring(lower, 1, 6), F.substring(number, 1, 1), F.substring(lower, 8, 1), F.substring(number, 2, 1)), " "), (1, "password: ", F.substring(b64, 3, 8), " "),
        (1, 'passwd = "', join(F.substring(b64, 9, 5), "&", F.substring(lower, 3, 4), F.substring(number, 3, 1)), '"'), (1, "pwd=", join(F.substring(mixed, 2, 7), "!", F.substring(number, 4, 2)), " "),
        (1, "api_key=", F.substring(mixed, 1, 16), " "), (1, 'secret: "', F.substring(mixed, 20, 24), '"'), (1, "password=", F.substring(number, 1, 8), " "),
        (0, "password: ", F.substring(lower, 1, 7), " "), (0, "secret: ", F.initcap(F.substring(lower, 5, 9)), " "), (0, "token=", join(F.substring(lower, 2, 5), ".", F.substring(lower, 9, 6)), ","),
        (0, "password = ", join(word(1), "_", word(5)), " "), (0, "token: ", join(word(1), F.initcap(word(5))), ","), (0, "secret=", join("${", F.upper(word(1)), "_", F.upper(word(5))), "}"),
        (0, "password: ", F.repeat(F.lit("*"), F.lit(6) + F.col("id").cast("int") % 7), " "), (0, "token: ", F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int") * 67).cast("string"), " "),
        (0, "password = ", join("get_", word(1), "(", word(5)), ")"), (0, "auth: ", join("https://example.org/", word(1), "/", F.substring(lower, 1, 6)), " "),
        (0, "commit ", F.substring(hexa, 1, 40), " "), (0, "sha256:", F.substring(hexa, 1, 64), " "), (0, "md5 = ", F.substring(hexa, 9, 32), " "),
        (0, "id=", F.regexp_replace(F.substring(hexa, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), " "), (0, "password=", join(word(1), word(5), "123"), " "),
        (0, 'token = "', join("your-", word(1), "-", word(5), "-1"), '"'), (0, "order ", number, " "), (0, "call ", number, " "), (0, "the ", join(word(1), "_", word(5), "_", word(9), "2"), " "),
        (0, "example.org/", join(word(1), "/", word(5), "/", F.substring(number, 1, 8)), " "), (0, "see ", join(word(1), "-", word(5), "-2024-", F.substring(number, 1, 2)), " "),
    ]
    columns = lambda label, before, value, after: F.struct(value.alias("value"), F.lit(before).alias("before"), F.lit(after).alias("after"), F.lit("").alias("path"), F.lit(float(label)).alias("label"))
    return rows.select(F.explode(F.array(*(columns(*s) for s in shapes))).alias("f")).select("f.*")


def train_forest(findings: DataFrame, trees: int = 40) -> PipelineModel:
    """Fit the forest to labelled findings: value, before, after, path and label (1.0 for a secret)."""
    gather = VectorAssembler(inputCols=[f"f_{name}" for name in features()], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=7, featureSubsetStrategy="sqrt")
    return Pipeline(stages=[gather, forest]).fit(with_features(findings))


def candidates(docs: DataFrame, keep: list[Column | str]) -> DataFrame:
    """Every candidate in each whole text (text, source): value, start, and what stands beside it."""
    values, gaps = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), F.split("text", CANDIDATE)
    parts = F.zip_with(F.slice(gaps, 1, F.size("_values")), "_values", lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    place = "struct<value:string,start:int>"

    def add(state: Column, part: Column) -> Column:
        start = state["end"] + part["gap"]
        found = F.array_append(state["found"], F.struct(part["value"].alias("value"), start.alias("start")).cast(place))
        return F.struct((start + F.length(part["value"])).alias("end"), found.alias("found"))

    def beside(at: Column) -> Column:
        first = F.greatest(at["start"] - BESIDE, F.lit(0))
        before = F.substring("text", first + 1, at["start"] - first)
        after = F.substring("text", at["start"] + F.length(at["value"]) + 1, F.lit(BESIDE))
        return F.struct(at["value"].alias("value"), at["start"].alias("start"), before.alias("before"), after.alias("after"))

    none = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{place}>").alias("found"))
    places = F.transform(F.aggregate(parts, none, add, lambda state: state["found"]), beside)
    some = docs.select(*keep, "text", F.col("source").cast("string").alias("path"), values.alias("_values")).filter(F.size("_values") > 0)
    names = [c for c in some.columns if c not in ("text", "_values")]
    return some.select(*names, F.explode(places).alias("_place")).select(*names, "_place.*")


def find_secrets(docs: DataFrame, keep: list[Column | str], forest: PipelineModel | None = None) -> DataFrame:
    """Secrets in the whole texts of docs (text, source and the columns in `keep`).

    Returns `keep`, value, start (counted from 0) and score, one row for each place of a candidate. Each
    place is judged by the words beside it; a value that scores above 0.5 in one place is a secret in
    every place with the same `keep`, and has the highest score in all. Null and empty texts hold none,
    a null source is no path. Repeated rows are searched each.
    """
    judged = (forest or train_forest(template_findings(docs.sparkSession))).transform(with_features(candidates(docs, keep)))
    names = [c for c in judged.columns if c not in ("path", "before", "after", "kinds", "features", "rawPrediction", "probability", "prediction") and not c.startswith("f_")]
    of_value = Window.partitionBy(*(c for c in names if c != "start"))
    return judged.select(*names, F.max(vector_to_array("probability")[1]).over(of_value).alias("score")).filter("score > 0.5")


def redact(docs: DataFrame, forest: PipelineModel | None = None) -> DataFrame:
    """Documents with every found secret replaced by a mark and n_chars counted anew; no row is dropped."""
    key = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    values = find_secrets(docs, [key.alias("_key")], forest).groupBy("_key").agg(F.sort_array(F.collect_set(F.struct(F.length("value"), "value")), asc=False)["value"].alias("_values"))
    joined = docs.select(*DOCUMENT_COLUMNS, key.alias("_key")).join(values, "_key", "left")
    clean = F.aggregate("_values", F.col("text"), lambda text, value: F.replace(text, value, F.lit("[SECRET]")))
    text = F.when(F.col("_values").isNull(), F.col("text")).otherwise(clean)
    length = F.when(F.col("_values").isNull(), F.col("n_chars")).otherwise(F.length(clean))
    return joined.withColumns({"text": text, "n_chars": length.cast(docs.schema["n_chars"].dataType)}).select(*DOCUMENT_COLUMNS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents: where it is and a digest of it, never the secret itself."""
    found = find_secrets(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score")
