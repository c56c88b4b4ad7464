"""Models over postings: the English category from title and skills, salary
estimates for postings that do not disclose pay, and what each skill adds to pay.

The category model is Spark ML's multinomial logistic regression on hashed
title words and word pairs. Training aggregates gradients across the
cluster (the model is features x classes, independent of the row count) and
scoring is a per-row dot product. Hashing keeps the feature space fixed, so
no vocabulary is collected to the driver. Skill names were tried as extra
terms and lowered held-out accuracy, so the model reads titles only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, IndexToString, NGram, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.lookup import translate
from hirelake.functions.text import strip_ws
from hirelake.operators.curation import OTHER_CATEGORY
from hirelake.session import stored_copy
from hirelake.sources.landed import Lookups

NUM_FEATURES = 1 << 16
PAY_FEATURES = 1 << 14
PAY_PENALTY = 0.2
# Weight of the squared premiums against the squared errors of all postings.
PREMIUM_PENALTY = 10.0
_WORD_SPLIT = r"(?U)[^\p{L}\p{N}]+"


def _features(df: DataFrame) -> DataFrame:
    # Null-safe even for rows a later filter drops: the optimizer may
    # evaluate the feature transformers before that filter.
    title = F.coalesce(F.col("title"), F.lit(""))
    words = F.filter(F.split(F.lower(title), _WORD_SPLIT), lambda w: w != "")
    with_words = df.withColumn("_words", words)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(with_words)
    return pairs.withColumn("terms", F.concat("_words", "_pairs")).drop("_words", "_pairs")


def category_from_title(labelled: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """(h_id, held_out, predicted) for postings with a title.

    ``labelled`` has h_id, title and category_en. Postings with
    ``h_id % holdout_mod == 0`` are held out; the model trains on the other
    postings whose category is known (not 'Other') and predicts a trained
    category for every input row.
    """
    rows = _features(labelled.filter(F.col("title").isNotNull())).withColumn(
        "held_out", (F.col("h_id") % holdout_mod) == 0
    )
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES)
    # Training reads the features several times, and scoring once more.
    rows = stored_copy(tf.transform(rows).select("h_id", "held_out", "category_en", "features"), "features")
    train = rows.filter(~F.col("held_out") & (F.col("category_en") != OTHER_CATEGORY))
    indexer = StringIndexer(inputCol="category_en", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", maxIter=50, regParam=0.001
    )
    model = Pipeline(stages=[indexer, lr]).fit(train)
    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    # The indexer is only needed for training; scoring uses features alone.
    scored = model.stages[1].transform(rows)
    return to_name.transform(scored).select("h_id", "held_out", "predicted")


def _pay_rows(postings: DataFrame) -> DataFrame:
    """Hashed terms (the category, the city and each skill) and dollar bounds
    of clean postings."""
    named = F.array(F.concat(F.lit("category "), "category_en"), F.concat(F.lit("city "), "location"))
    skills = F.transform(F.split("skills", ";"), lambda s: F.concat(F.lit("skill "), s))
    terms = F.concat(named, F.coalesce(skills, F.array().cast("array<string>")))
    rows = postings.select(
        "h_id", "category_en", "location", "min_salary_usd", "max_salary_usd",
        F.filter(terms, lambda t: t.isNotNull()).alias("terms"),
    )
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=PAY_FEATURES, binary=True).transform(rows)


def salary_estimate(postings: DataFrame, archive: DataFrame) -> DataFrame:
    """(h_id, category_en, location, est_min_usd, est_max_usd) for those of the
    clean ``postings`` that do not disclose a dollar minimum.

    Two linear models on hashed terms are fitted to the disclosed pay of the
    postings and of the ``archive`` of earlier ones, curated alike: one for the
    logarithm of the minimum, one for that of the range, maximum over minimum. A
    range is at least 1, so no estimated minimum exceeds its maximum. Without
    disclosed pay the estimates are NULL.
    """
    low, high = F.col("min_salary_usd"), F.col("max_salary_usd")
    known = _pay_rows(postings.unionByName(archive).filter(low > 0)).select(
        "features", F.ln(low).alias("low"), F.when(high >= low, F.ln(high / low)).alias("range")
    ).checkpoint()
    estimated = _pay_rows(postings.filter(low.isNull()))
    for target in ("low", "range"):
        examples = known.filter(F.col(target).isNotNull())
        if examples.isEmpty():
            estimated = estimated.withColumn(f"est_{target}", F.lit(None).cast("double"))
            continue
        model = LinearRegression(
            labelCol=target, predictionCol=f"est_{target}", regParam=PAY_PENALTY, solver="l-bfgs"
        ).fit(examples)
        estimated = model.transform(estimated)
    est_min = F.exp("est_low")
    est_max = est_min * F.exp(F.greatest(F.coalesce("est_range", F.lit(0.0)), F.lit(0.0)))
    return estimated.select(
        "h_id", "category_en", "location", F.round(est_min, 2).alias("est_min_usd"), F.round(est_max, 2).alias("est_max_usd")
    )


def english_skill_names(vacancies: DataFrame, lookups: Lookups) -> DataFrame:
    """Distinct (h_id, skill_name) of the skill lists of stored vacancies, after both
    translation passes."""
    names = vacancies.select("h_id", F.explode(F.array_distinct(F.transform(F.split("skills", ";"), strip_ws))).alias("skill_name"))
    names = names.filter(F.col("skill_name") != "")
    for dictionary in ("skill_pass1", "skill_pass2"):
        names = translate(names, "skill_name", lookups.dictionary(dictionary))
    return names.distinct()


def skill_pay_premium(clean: DataFrame, skills: DataFrame) -> DataFrame:
    """(skill_name, postings, pay_factor): how much a skill raises or lowers pay
    between postings alike in category, city and other skills; 1.1 is 10% more.

    ``clean`` holds curated postings, of which those that disclose pay count;
    ``skills`` the (h_id, skill_name) pairs of postings. The logarithm of the dollar
    minimum is modelled as a sum of one term for the category, one for the city and one for
    each skill. A penalty on the terms' squares keeps those of rare skills near 0.
    Every category, city and skill has a feature of its own, so the model's size,
    which the Spark driver holds, is that of their distinct names.
    """
    paid = clean.filter(F.col("min_salary_usd") > 0).select(
        "h_id", F.ln("min_salary_usd").alias("pay"),
        F.array(F.concat(F.lit("category "), "category_en"), F.concat(F.lit("city "), "location")).alias("_place"),
    )
    skill_term = F.concat(F.lit("skill "), "skill_name")
    lists = skills.groupBy("h_id").agg(F.collect_list(skill_term).alias("_skills"))
    rows = paid.join(lists, "h_id", "left").select(
        "pay", F.concat("_place", F.coalesce("_skills", F.array().cast("array<string>"))).alias("terms")
    ).checkpoint()
    named = rows.select(F.explode("terms").alias("_term")).filter(F.startswith("_term", F.lit("skill ")))
    demand = named.groupBy("_term").agg(F.count(F.lit(1)).alias("postings")).select(
        F.substring("_term", len("skill ") + 1, 2**31 - 1).alias("skill_name"), "postings", F.array("_term").alias("terms")
    )
    count, spread = rows.agg(F.count(F.lit(1)), F.stddev("pay")).first()
    if not spread:  # no pay to compare
        return demand.select("skill_name", "postings", F.lit(1.0).alias("pay_factor"))
    vectors = CountVectorizer(inputCol="terms", outputCol="features", binary=True, vocabSize=2**31 - 1).fit(rows)
    # Spark divides errors by twice the count, and scales the penalty by the spread of the label.
    model = LinearRegression(
        labelCol="pay", predictionCol="_pay", regParam=PREMIUM_PENALTY * spread / count, standardization=False,
        solver="l-bfgs", maxIter=1000, tol=1e-12,
    ).fit(vectors.transform(rows))
    scored = model.transform(vectors.transform(demand))
    return scored.select("skill_name", "postings", F.exp(F.col("_pay") - F.lit(model.intercept)).alias("pay_factor"))
