"""Message sentiment: author label, lexicon score and their blend.

The score follows the published rules of the VADER method (Hutto and
Gilbert, ICWSM 2014) over a lexicon table the caller supplies: word
valences, boosting and dampening words, negation within three words,
capitalised emphasis and the contrastive "but".  Words are exploded to rows,
joined to the lexicon and summed back per message, all in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import clean_text

# Rule constants of the method: booster step, capitalisation emphasis,
# negation factor and the normalisation constant alpha.
BOOST = 0.293
CAPS_EMPHASIS = 0.733
NEGATION = -0.74
ALPHA = 15.0

# Negation words (apostrophes are already removed by cleaning).
NEGATORS = [
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt", "dont", "hadnt",
    "hasnt", "havent", "isnt", "mightnt", "mustnt", "neednt", "neither", "never", "none", "nope",
    "nor", "not", "nothing", "nowhere", "oughtnt", "shant", "shouldnt", "wasnt", "werent", "without",
    "wont", "wouldnt", "rarely", "seldom", "despite", "no", "nobody",
]

# Words that raise the intensity of the next sentiment words.
BOOSTERS_UP = [
    "absolutely", "amazingly", "awfully", "completely", "considerably", "decidedly", "deeply",
    "enormously", "entirely", "especially", "exceptionally", "extremely", "fabulously", "greatly",
    "highly", "hugely", "incredibly", "intensely", "majorly", "more", "most", "particularly",
    "purely", "quite", "really", "remarkably", "so", "substantially", "thoroughly", "totally",
    "tremendously", "uber", "unbelievably", "unusually", "utterly", "very",
]

# Words that lower the intensity of the next sentiment words.
BOOSTERS_DOWN = [
    "almost", "barely", "hardly", "less", "little", "marginally", "occasionally", "partly",
    "scarcely", "slightly", "somewhat", "sort", "kind",
]

KEY = ["coin", "msg_id"]


def label_sentiment(tag: Column) -> Column:
    """1 for the exact tag 'Bullish', -1 for any other tag, 0 without a tag."""
    return F.when(tag == "Bullish", 1).when(tag.isNotNull(), -1).otherwise(0).cast("int")


def _booster(word: Column) -> Column:
    return (F.when(word.isin(*BOOSTERS_UP), BOOST).when(word.isin(*BOOSTERS_DOWN), -BOOST)
            .otherwise(0.0))


def score_sentiment(messages: DataFrame, lexicon: DataFrame, text_col: str = "clean_text") -> DataFrame:
    """Compound score in [-1, 1] per message; messages without scored words get 0."""
    words = messages.select(*KEY, F.col(text_col).alias("_text"), F.posexplode(
        F.split(F.trim(F.col(text_col)), " +")).alias("pos", "word"))
    words = words.filter(F.col("word") != "").withColumn("lw", F.lower("word"))
    mixed = F.col("_text") != F.upper(F.col("_text"))
    lex = F.broadcast(lexicon.select(F.lower("word").alias("lw"), "valence"))
    w = Window.partitionBy(*KEY).orderBy("pos")
    whole = Window.partitionBy(*KEY)
    tagged = words.join(lex, "lw", "left").select(
        *KEY, "pos", "lw", "valence",
        ((F.col("word") == F.upper(F.col("word"))) & (F.col("word") != F.lower(F.col("word")))
         & mixed).alias("caps"),
        *[F.lag("lw", i).over(w).alias(f"p{i}") for i in (1, 2, 3)],
        F.min(F.when(F.col("lw") == "but", F.col("pos"))).over(whole).alias("but_pos"))
    v = F.col("valence")
    sign = F.signum(v)
    boosted = v + F.when(F.col("caps"), CAPS_EMPHASIS * sign).otherwise(0.0)
    for i, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
        step = _booster(F.col(f"p{i}")) * decay * sign
        boosted = boosted + F.coalesce(step, F.lit(0.0))
    negated = F.lit(False)
    for i in (1, 2, 3):
        negated = negated | F.coalesce(F.col(f"p{i}").isin(*NEGATORS), F.lit(False))
    scored = F.when(negated, boosted * NEGATION).otherwise(boosted)
    contrast = (F.when(F.col("but_pos").isNull(), 1.0).when(F.col("pos") < F.col("but_pos"), 0.5)
                .when(F.col("pos") > F.col("but_pos"), 1.5).otherwise(1.0))
    per_word = tagged.filter(v.isNotNull()).select(*KEY, (scored * contrast).alias("s"))
    sums = per_word.groupBy(*KEY).agg(F.sum("s").alias("s"))
    compound = F.col("s") / F.sqrt(F.col("s") * F.col("s") + F.lit(ALPHA))
    scores = messages.select(*KEY).join(sums, KEY, "left")
    bounded = F.greatest(F.least(F.coalesce(compound, F.lit(0.0)), F.lit(1.0)), F.lit(-1.0))
    return scores.select(*KEY, bounded.alias("sentiment_score"))


def blend(label: Column, score: Column) -> Column:
    """Mean of the author label and the lexicon score."""
    return (label.cast("double") + score) / 2.0


def sentiment_rows(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Messages with ``ts`` (their creation time), ``sentiment``, ``sentiment_score`` and ``weighted_score``."""
    messages = messages.withColumn("clean_text", clean_text(F.col("body")))
    scored = (messages.join(score_sentiment(messages, lexicon), KEY).withColumn("sentiment", label_sentiment(F.col("tag")))
              .withColumnRenamed("created_at", "ts"))
    return scored.withColumn("weighted_score", blend(F.col("sentiment"), F.col("sentiment_score")))
