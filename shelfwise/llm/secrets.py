"""Find credentials in text by known forms and by tests for randomness.

Known forms are regular expressions.  Beyond them, every long token is tested
for being random under the encoding that its characters suggest: chi-squared
uniformity over character classes, the number of runs, and serial correlation
of neighbouring characters.  The smallest of the three p-values, times three,
is the token's.  Benjamini-Hochberg control over all distinct tokens, weighted
by length because short tokens say less, rejects those that aren't random;
what is left is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ASSIGNED = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "random")
_SPANS = "array<struct<start:int,kind:int,end:int,hit:string>>"


def _located(text: Column, matches: Column, kind: int) -> Column:
    """Places of successive matches in code points: each is the next occurrence of its string."""
    def step(done, match):
        begin = F.position(match, text, done["at"])
        end = begin + F.char_length(match)
        span = F.struct((begin - 1).alias("start"), F.lit(kind).alias("kind"), (end - 1).alias("end"), match.alias("hit"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    first = F.struct(F.lit(1).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(matches, first, step, lambda done: done["spans"])).otherwise(F.array().cast(_SPANS))


def _normal_tail(z: Column) -> Column:
    """Chance of a standard normal value above z, to about three decimals."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def randomness(tokens: DataFrame) -> DataFrame:
    """Add length, without marks, and p, the chance of such a token under random characters, to distinct tokens.

    Only letters and digits are tested, since marks may part groups of them; in
    random base 64, they are random without the marks, too.  The encoding is
    hex, base 32, base 36 or base 62, whichever is the smallest that has them
    all.
    """
    encoding = F.expr(
        "CASE WHEN regexp(body, '^[0-9a-f]+$|^[0-9A-F]+$') THEN named_struct('digit', 10/16D, 'upper', 3/16D, 'lower', 3/16D) "
        "WHEN regexp(body, '^[A-Z2-7]+$') THEN named_struct('digit', 6/32D, 'upper', 9/32D, 'lower', 17/32D) "
        "WHEN regexp(body, '^[0-9a-z]+$|^[0-9A-Z]+$') THEN named_struct('digit', 10/36D, 'upper', 9/36D, 'lower', 17/36D) "
        "ELSE named_struct('digit', 10/62D, 'upper', 26/62D, 'lower', 26/62D) END"
    )
    # classes: d for digits; letters by case, or where there is one case by whether words use them much, or by half for hex
    often = F.when(F.col("body").rlike("^[0-9a-fA-F]+$"), F.regexp_replace(F.lower("body"), "[a-c]", "U")).otherwise(F.regexp_replace(F.lower("body"), "[aeilnorst]", "U"))
    cases = F.regexp_replace("body", "[A-Z]", "U")
    classes = F.regexp_replace(F.regexp_replace(F.when(F.col("encoding.lower") == 26 / 62, cases).otherwise(often), "[a-z]", "l"), "[0-9]", "d")
    df = tokens.withColumn("body", F.regexp_replace("token", "[^0-9A-Za-z]", "")).withColumn("encoding", encoding)
    df = df.withColumn("classes", classes).withColumn("length", F.char_length("body"))
    df = df.withColumns({c: F.char_length(F.regexp_replace("classes", f"[^{c}]", "")) for c in "dUl"})
    n = F.col("length")
    chi = sum((F.col(c) - n * F.col(f"encoding.{name}")) ** 2 / (n * F.col(f"encoding.{name}")) for c, name in (("d", "digit"), ("U", "upper"), ("l", "lower")))
    same = sum(F.col(f"encoding.{name}") ** 2 for name in ("digit", "upper", "lower"))
    # positions where a new run of classes begins
    breaks = F.char_length(F.regexp_replace("classes", r"(.)(?=\1)", "")) - 1
    runs = F.abs(breaks - (n - 1) * (1 - same)) / F.sqrt((n - 1) * same * (1 - same))
    codes = F.transform(F.slice(F.split("body", ""), 1, n), F.ascii)
    pairs = F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda a, b: (a * b).cast("double"))

    def add(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, v: s + v)

    mean = add(F.transform(codes, lambda c: c.cast("double"))) / n
    spread = add(F.transform(codes, lambda c: (c - 0.0) * (c - 0.0))) / n - mean * mean
    serial = F.abs((add(pairs) / (n - 1) - mean * mean) / F.greatest(spread, F.lit(1e-9))) * F.sqrt(n - 1)
    p = 3 * F.least(F.exp(-chi / 2), 2 * _normal_tail(runs), 2 * _normal_tail(serial))  # two degrees of freedom
    return df.select("token", "length", F.least(F.lit(1.0), p).alias("p"))


def _random_tokens(tokens: DataFrame, rate: float) -> DataFrame:
    """Tokens left when Benjamini-Hochberg has rejected those that aren't random.

    A token weighs as much as its length, at most 40, over the mean of these:
    between a half and two, so that one with a p-value over twice the rate is
    always left.  Works on a table of p-values rounded to hundredths of a power
    of ten, so no global sort of tokens is needed.
    """
    scored = randomness(tokens).withColumn("weight", F.greatest(F.lit(20), F.least(F.lit(40), "length")) / 20)
    scored = scored.withColumn("weighted", F.col("p") / F.col("weight"))
    scored = scored.withColumn("level", F.ceil(100 * F.log10(F.greatest("weighted", F.lit(1e-30)))).cast("int"))
    levels = scored.groupBy("level").agg(F.count("*").alias("count"), F.sum("weight").alias("weight"))
    levels = levels.groupBy().agg(F.array_sort(F.collect_list(F.struct("level", "count"))).alias("levels"), F.sum("count").alias("total"), F.sum("weight").alias("weight"))
    # the highest level whose p-value is at most rate * rank / total
    cut = F.aggregate(
        "levels",
        F.struct(F.lit(0).cast("bigint").alias("rank"), F.lit(-10_000).alias("cut")),
        lambda s, v: F.struct(
            (s["rank"] + v["count"]).alias("rank"),
            F.when(F.pow(F.lit(10.0), v["level"] / 100) * F.col("weight") <= rate * (s["rank"] + v["count"]), v["level"]).otherwise(s["cut"]).alias("cut"),
        ),
        lambda s: s["cut"],
    )
    return scored.join(F.broadcast(levels.select(cut.alias("cut"))), F.col("level") > F.col("cut")).select("token")  # one row


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """Add secrets to rows with a column text: an array of (start, kind, end, hit) by start.

    Places count code points, the end is exclusive, and kind is a place in
    KINDS.  assign: a value of six characters or more given to a name like
    password or token; access: cloud access keys; hex: 24 hex digits or more;
    random: other tokens of 20 characters or more that pass for random and
    hold a digit next to a letter, unlike dated paths.  Spans of different kinds may overlap, but
    random ones stay clear of the others.  Missing and empty texts have none.
    A column named secrets is replaced, all others stay, and repeated rows
    stay apart.
    """
    text = F.coalesce("text", F.lit(""))
    whole, value = F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(0)), F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(1))
    tokens = F.filter(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), lambda t: t.rlike("[0-9][A-Za-z]|[A-Za-z][0-9]"))
    words = docs.select(F.explode(F.array_distinct(tokens)).alias("token")).distinct()
    passed = _random_tokens(words, rate)

    assigned = F.filter(F.zip_with(_located(text, whole, 0), value, lambda s, v: F.when(F.char_length(v) >= 6, s)), lambda s: s.isNotNull())
    known = F.concat(assigned, _located(text, F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)), 1), _located(text, F.regexp_extract_all(text, F.lit(HEX), F.lit(0)), 2))
    rows = docs.drop("secrets").withColumn("_known", known).withColumn("_tokens", _located(text, tokens, 3))
    clear = F.filter("_tokens", lambda t: ~F.exists("_known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    rows = rows.withColumn("_tokens", clear).withColumn("_text", F.md5(text))
    found = rows.select("_text", F.explode("_tokens").alias("span")).join(passed, F.col("span.hit") == F.col("token"))
    found = found.groupBy("_text").agg(F.collect_set("span").alias("_random"))
    every = F.concat("_known", F.coalesce("_random", F.array().cast(_SPANS)))
    return rows.join(found, "_text", "left").withColumn("secrets", F.array_sort(every)).drop("_text", "_known", "_tokens", "_random")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def _of_kind(kind: int) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")


def scan_secrets(spark, data_dir: str) -> DataFrame:
    """Places of credentials in every document, with counts by known form."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    counts = [_of_kind(k).alias(f"n_{KINDS[k]}") for k in range(3)]
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by a mark; a missing text stays so."""

    def step(done, span):
        new = span["start"] >= done["at"]
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), F.when(new, F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"]).alias("out")
        )

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, first, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
