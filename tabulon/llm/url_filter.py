"""Judge page addresses: fixed rules first, then a learned model.

A rule names a host (with its subdomains) and the beginning of a path. Where
none fits, a logistic regression on hashed character n-grams of host and path
decides; it is trained from a small table of labelled addresses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.readers import table_file

# (host, path, verdict); the longest rule that fits wins.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
NGRAMS = (3, 4, 5)
HASHED_FEATURES = 1 << 16
# Names that train the default model, as hosts and in paths; all are made up.
WANTED_HOSTS = """
archive atlas bakery biology blog.garden blog.kitchen books botany bridge cityhall climate college
community cooking courier daily docs encyclopedia engineering essays farmers forum.history gallery
geography guide harbour health herald history hospital institute journal kitchen language law letters
library literature m.news magazine maps mathematics medicine mountain museum music nature news notes
observer orchestra parks philosophy physics poetry post press recipes research review school science
society sports stories study teachers theatre theology theory therapy thesis thinking times tourism town
travel university weather wiki www.library www.nature www.reader www.school www.science writers
""".split()
UNWANTED_HOSTS = """
adclick ads ads-click ads-server adserver adtrack ads-tracker banner-ads best-casino bet-now bets
betting big-win bonus-casino buy-pills casino casino-bonus casino-online cheap-meds cheap-pills
cheap-watches click-track crypto-doubler diet-pills discount-pills easy-money fast-cash free-bets
free-bonus free-casino free-iphone free-money free-prizes free-spins get-rich hot-singles jackpot-win
link-farm lottery-win lucky-casino m.casino m.free-spins meds-online online-betting online-casino
payday-loans pills pills-shop poker-win popup-ads prize-win quick-loans slots-win spam spam-links
sports-bets spyware tracker-ads track-pixel viagra-pills warez win-big win-cash www.ads-network
www.bets www.cheap-viagra www.spam-mail xxx-cams
""".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct (rule, verdict), or NULL.

    The rules are a short list kept by hand; they become one expression.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def character_ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by where they come from."""
    def grams(mark: str, text: Column, n: int) -> Column:
        begins = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(begins, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    ends = [("h:", F.concat(F.lit("^"), host, F.lit("$"))), ("p:", path)]
    return reduce(F.concat, [grams(mark, text, n) for mark, text in ends for n in NGRAMS])


def default_labels(spark: SparkSession) -> DataFrame:
    """The built-in labelled addresses: ``url`` and ``label`` (1: unwanted).

    Every host stands under each ending, so an ending or a language tells nothing.
    Every name also stands in paths on wanted hosts, where it alone decides, and
    wanted names stand in paths on unwanted hosts, which stay unwanted.
    """
    ends = (".example.com", ".example.net", ".example.org")
    rows = [
        (f"https://{name}{end}{path}", float(label))
        for label, names in enumerate((WANTED_HOSTS, UNWANTED_HOSTS))
        for name in names
        for end, path in zip(ends, ("/en/1", "/fr/27", "/de/345"))
    ]

    def on_hosts(hosts: list[str], names: list[str], label: float) -> None:
        for i, name in enumerate(names):
            word = name.split(".")[-1]
            for k, path in enumerate((f"/{word}", f"/en/{word}/{i}", f"/{i}/{word}.html")):
                rows.append((f"https://{hosts[(i + 29 * k) % len(hosts)]}{ends[(i + k) % 3]}{path}", label))

    on_hosts(WANTED_HOSTS, WANTED_HOSTS, 0.0)
    on_hosts(WANTED_HOSTS, UNWANTED_HOSTS, 1.0)
    on_hosts(UNWANTED_HOSTS, WANTED_HOSTS, 1.0)
    return spark.createDataFrame(rows, "url string, label double")


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Train on a small table of ``url`` and ``label`` (1: block)."""
    grams = labelled.select("label", character_ngrams(*url_parts(F.col("url"))).alias("grams"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=HASHED_FEATURES, binary=True)
    rows = hashing.transform(grams).cache()
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(rows)
    rows.unpersist()
    return PipelineModel([hashing, model])


def judge_urls(pages: DataFrame, model: PipelineModel, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of ``pages(page_id, url)``.

    ``verdict`` is the rule's, else ``block`` where the model's ``score``
    (probability of an unwanted page) is over 0.5. An address that is missing
    or has no ``://`` has an empty host and path, fits no rule, and is allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = model.transform(parts.withColumn("grams", character_ngrams(F.col("host"), F.col("path"))))
    judged = scored.select(
        "page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("found"),
        F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("probability")[1]).alias("score"),
    )
    learned = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = spark.read.parquet(table_file(data_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, fit_url_model(default_labels(spark)))
