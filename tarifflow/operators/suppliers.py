"""Supplier names and prices across the history: sketches, clusters, matches, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifflow import config
from tarifflow.functions.prices import price_number
from tarifflow.operators.quality import nfc
from tarifflow.session import checkpoint_root


def approx_distinct_suppliers(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: HyperLogLog++ estimate of distinct supplier texts, exact rows."""
    return history.groupBy("feed_country").agg(
        F.approx_count_distinct("SPLY_NM_FULL", rsd).cast("double").alias("approx_suppliers"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_price_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per country code: priced rows and approximate 50th, 90th, 99th percentiles.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them; rank error is at most n/accuracy.
    """
    priced = history.select("CTRY_CD", price_number(F.col("PRC_PER_KWH_WH_IVA_PBL_RT")).cast("double").alias("kwh"))
    priced = priced.where(F.col("kwh").isNotNull())
    q = F.percentile_approx("kwh", [0.5, 0.9, 0.99], accuracy)
    g = priced.groupBy("CTRY_CD").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(
        "CTRY_CD", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def top_supplier_names(history: DataFrame, k: int = 10) -> DataFrame:
    """Per country: the k most frequent supplier texts with their counts.

    Counts are exact (a partial aggregation per (country, text)); the top-k
    window then runs over distinct texts of a country only.
    """
    counts = history.where(F.col("SPLY_NM_FULL").isNotNull()).groupBy("feed_country", "SPLY_NM_FULL").agg(
        F.count(F.lit(1)).cast("double").alias("approx_rows")
    )
    w = Window.partitionBy("feed_country").orderBy(F.col("approx_rows").desc(), F.col("SPLY_NM_FULL").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("feed_country", "rank", "SPLY_NM_FULL", "approx_rows")


def lower_median_by_group(values: DataFrame, keys: list[str], value: str, out: str, times: str) -> DataFrame:
    """Exact lower median (value at rank ceil(n/2)) per group, each value counted as often as ``times`` says.

    The ranking window runs over distinct values of a group, not over its rows.
    """
    hist = values.groupBy(*keys, value).agg(F.sum(times).alias("c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy(*keys))
    )
    hit = hist.where((F.col("cum") >= F.ceil(F.col("n") / 2)) & (F.col("cum") - F.col("c") < F.ceil(F.col("n") / 2)))
    return hit.select(*keys, F.col(value).alias(out))


def priced_rows(history: DataFrame) -> DataFrame:
    """The rows that have an energy price: source_key, record_no, CTRY_CD, RT, TP_CHRG and kwh."""
    kwh = price_number(F.col("PRC_PER_KWH_WH_IVA_PBL_RT")).alias("kwh")
    return history.select("source_key", "record_no", "CTRY_CD", "RT", "TP_CHRG", kwh).where(F.col("kwh").isNotNull())


def price_outliers(priced: DataFrame, factor: int = 5) -> DataFrame:
    """Priced rows further than ``factor`` MADs from their group's lower median.

    ``priced`` comes from ``priced_rows`` and is read twice, so it had better be stored. Both medians are
    found from how often each price occurs; only the last step looks at single rows.
    """
    # Group keys may be NULL; a NULL-safe key column keeps NULLs as one group in joins.
    p = priced.select("source_key", "record_no", "kwh", F.struct("CTRY_CD", "RT", "TP_CHRG").alias("g"))
    prices = p.groupBy("g", "kwh").agg(F.count(F.lit(1)).alias("times"))
    deviation = F.abs(F.col("kwh") - F.col("median"))
    med = lower_median_by_group(prices, ["g"], "kwh", "median", "times")
    mad = lower_median_by_group(prices.join(med, "g").withColumn("dev", deviation), ["g"], "dev", "mad", "times")
    j = p.join(F.broadcast(med.join(mad.where("mad > 0"), "g")), "g")
    out = j.where(deviation > F.col("mad") * factor)
    return out.select(
        "source_key",
        "record_no",
        F.col("kwh").cast("decimal(18,6)").alias("kwh"),
        F.col("median").cast("decimal(18,6)").alias("median"),
        F.col("mad").cast("decimal(18,6)").alias("mad"),
    )


def name_form(text) -> "F.Column":
    """Comparison form for clustering: NFC, upper case, no white space, '.' or ','."""
    return F.regexp_replace(F.upper(nfc(text)), r"[\s.,]+", "")


def supplier_name_clusters(history: DataFrame, directory: DataFrame) -> DataFrame:
    """Connected components of supplier spellings.

    Names link when their forms are equal or when both are directory names of
    one code. Labels (the smallest name) propagate through form and code
    groups until no label changes; each round is two grouped minimums.
    """
    names = (
        history.where(F.col("SPLY_NM_FULL").isNotNull()).select(F.col("SPLY_NM_FULL").alias("name")).distinct()
        .unionByName(directory.select(F.col("full_name").alias("name")))
        .distinct()
    )
    dir_codes = directory.select(F.col("full_name").alias("name"), "code")
    nodes = names.join(dir_codes, "name", "left").withColumn("form", name_form(F.col("name")))
    checkpoint_root(history.sparkSession)
    label = nodes.select("name", "form", "code", F.col("name").alias("label")).checkpoint(eager=True)
    while True:
        by_form = label.groupBy("form").agg(F.min("label").alias("lf"))
        by_code = label.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("label").alias("lc"))
        nxt = (
            label.join(by_form, "form")
            .join(by_code, "code", "left")
            .select("name", "form", "code", F.least("label", "lf", F.coalesce("lc", "lf")).alias("label"))
        ).checkpoint(eager=True)
        changed = nxt.join(label.select("name", F.col("label").alias("old")), "name").where(
            F.col("label") != F.col("old")
        ).count()
        label = nxt
        if changed == 0:
            break
    codes = label.groupBy("label").agg(
        F.count_distinct("code").alias("nc"), F.min("code").alias("c")
    )
    j = label.join(codes, "label")
    return j.select(
        "name", F.col("label").alias("cluster"), F.when(F.col("nc") == 1, F.col("c")).alias("code")
    )


def match_form(text) -> "F.Column":
    """Comparison form for matching: NFC, upper case, single spaces, trimmed."""
    return F.trim(F.regexp_replace(F.upper(nfc(text)), r"\s+", " "))


def fuzzy_supplier_match(history: DataFrame, directory: DataFrame, block: int = 1000) -> DataFrame:
    """Closest directory entry (Levenshtein over forms) for each unknown supplier text.

    Texts meet the directory in blocks of about ``block`` entries, and each
    meeting yields one candidate, so neither side has to fit into one task. A
    block of no entry keeps texts in the result when the directory is empty.
    """
    unknown = (
        history.where((F.col("SPLY_NM") == config.UNKNOWN_SUPPLIER) & F.col("SPLY_NM_FULL").isNotNull())
        .select("SPLY_NM_FULL")
        .distinct()
        .withColumn("form", match_form(F.col("SPLY_NM_FULL")))
    )
    n_blocks = directory.count() // block + 1
    entry = F.struct(match_form(F.col("full_name")).alias("f"), F.col("full_name").alias("n"), F.col("code").alias("c"))
    blocks = (
        directory.groupBy(F.pmod(F.xxhash64("full_name"), F.lit(n_blocks)).alias("block"))
        .agg(F.collect_list(entry).alias("entries"))
        .select("entries")
    )
    nothing = directory.sparkSession.range(1).select(F.array().cast(blocks.schema["entries"].dataType).alias("entries"))
    closest = F.array_min(
        F.transform("entries", lambda e: F.struct(F.levenshtein(F.col("form"), e["f"]).alias("d"), e["n"].alias("n"), e["c"].alias("c")))
    )
    met = unknown.crossJoin(blocks.unionByName(nothing)).select("SPLY_NM_FULL", closest.alias("b"))
    return met.groupBy("SPLY_NM_FULL").agg(F.min("b").alias("b")).select(
        "SPLY_NM_FULL",
        F.col("b.n").alias("full_name"),
        F.col("b.c").alias("code"),
        F.col("b.d").cast("int").alias("distance"),
        (F.col("b.d") == 0).alias("exact_form"),
    )


def trigrams(form) -> "F.Column":
    """Character trigrams of a padded comparison form."""
    padded = F.concat(F.lit(" "), form, F.lit(" "))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, 3))


def train_code_classifier(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes over character trigrams.

    ``labelled`` has text, code and weight (rows behind that text). Returns
    (gram_weights, code_terms): log(count+1) per (code, gram), and per code its
    log prior and the log of its smoothing denominator. Both are aggregates
    bounded by the number of codes times distinct trigrams.
    """
    formed = labelled.withColumn("form", match_form(F.col("text")))
    grams = formed.select("code", "weight", F.explode(trigrams(F.col("form"))).alias("gram"))
    per = grams.groupBy("code", "gram").agg(F.sum("weight").alias("c"))
    vocab = per.select("gram").distinct().count()
    totals = per.groupBy("code").agg(F.sum("c").alias("t"))
    priors = labelled.groupBy("code").agg(F.sum("weight").alias("w"))
    all_w = labelled.agg(F.sum("weight")).collect()[0][0] or 1
    code_terms = totals.join(priors, "code").select(
        "code",
        F.log(F.col("w") / F.lit(float(all_w))).alias("log_prior"),
        F.log(F.col("t") + F.lit(float(vocab))).alias("log_denominator"),
    )
    return per.select("code", "gram", F.log(F.col("c") + 1).alias("lw")), code_terms


def classify_codes(texts: DataFrame, gram_weights: DataFrame, code_terms: DataFrame) -> DataFrame:
    """The most probable code for each text (column text) among codes sharing a trigram.

    score = log prior + sum over the text's trigrams of log((count+1)/(total+V)).
    """
    formed = texts.withColumn("form", match_form(F.col("text")))
    g = formed.select("text", F.explode(trigrams(F.col("form"))).alias("gram"))
    n = g.groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    hits = g.join(gram_weights, "gram").groupBy("text", "code").agg(F.sum("lw").alias("s"))
    scored = hits.join(n, "text").join(code_terms, "code").select(
        "text", "code", (F.col("log_prior") + F.col("s") - F.col("n") * F.col("log_denominator")).alias("score")
    )
    best = scored.groupBy("text").agg(F.max(F.struct("score", "code")).alias("b"))
    return best.select("text", F.col("b.code").alias("code"), F.col("b.score").alias("score"))


def supplier_code_classifier(history: DataFrame, directory: DataFrame) -> DataFrame:
    """Codes predicted for supplier texts that match no dictionary entry.

    Trained on the texts that do match (weighted by their rows) plus the
    dictionary names themselves.
    """
    known = history.where(F.col("SPLY_NM") != config.UNKNOWN_SUPPLIER).groupBy(
        F.col("SPLY_NM_FULL").alias("text"), F.col("SPLY_NM").alias("code")
    ).agg(F.count(F.lit(1)).alias("weight"))
    labelled = known.unionByName(
        directory.select(F.col("full_name").alias("text"), "code", F.lit(1).cast("long").alias("weight"))
    )
    weights, terms = train_code_classifier(labelled)
    unknown = history.where(
        (F.col("SPLY_NM") == config.UNKNOWN_SUPPLIER) & F.col("SPLY_NM_FULL").isNotNull()
    ).select(F.col("SPLY_NM_FULL").alias("text")).distinct()
    pred = classify_codes(unknown, weights, terms)
    return unknown.join(pred, "text", "left").select(
        F.col("text").alias("SPLY_NM_FULL"), F.col("code").alias("predicted_code"), "score"
    )
