"""URL filter: host and path rules first, then a linear model on character n-grams.

The model is a logistic regression on hashed character n-grams of host and path. It learns from a
small table of labelled URLs and decides where no rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAMS = (3, 4, 5)
FEATURES = 1 << 16

# Invented URLs under the reserved name "example": what a crawl should skip, and what it should keep.
BLOCKED_URLS = tuple(f"http://{name}" for name in """
    casino-royal.example/slots online-casino.example/bonus www.casinoking.example/play m.lucky-casino.example/en/12 vegascasino.example/
    best-bets.example/odds www.betnow.example/live bets-today.example/football m.sportsbets.example/en/88 bet-master.example/tips
    poker-room.example/tables blog.pokerstar-win.example/a big-win.example/jackpot www.win-cash.example/now slots-win.example/spin
    jackpot-city.example/en/5 freespins.example/slots roulette-online.example/play free-prize.example/winner free-gift.example/claim
    www.free-iphone.example/win get-free-cash.example/en/3 free-money.example/now m.free-coins.example/get
    discount-pharmacy.example/pills pills-online.example/buy www.diet-pills.example/order m.pillshop.example/en/41 blue-pills.example/sale
    cheap-meds.example/viagra cheap-viagra.example/order www.cheap-replica.example/watches cheap-followers.example/buy m.cheapcialis.example/en/7
    adult-chat.example/cams www.adultvideos.example/hd hot-adult.example/dating m.adult-dating.example/en/9 blog.adult-cams.example/live
    xxx-tube.example/videos www.sexcams.example/live porn-hd.example/free m.nude-girls.example/pics escort-girls.example/city
    spam-links.example/out www.spamhost.example/a bulk-spam.example/mail m.seo-spam.example/en/4 spam-blog.example/post
    link-farm.example/more www.content-farm.example/seo clickfarm.example/likes m.like-farm.example/en/2 buy-backlinks.example/seo
    ad-click.example/banner www.popup-ads.example/show ads-server.example/pixel m.adsnetwork.example/en/6 best-ads.example/click
    click-track.example/out www.tracker-pixel.example/t usertrack.example/id m.track-visits.example/en/1 banner-track.example/b
    fast-loans.example/cash payday-loan.example/apply www.crypto-doubler.example/invest forex-profit.example/signals hacked-keys.example/crack
    casinoplay.example/en/31 m.grand-casino.example/en/64 mobile-casino.example/slots slotsmania.example/spin www.betting-odds.example/live
    livebets.example/en/27 m.bets-online.example/en/90 free-slots.example/en/18 free-spins.example/bonus jackpot-slots.example/play
    www.winbig.example/en/52 cash-prize.example/claim pills-shop.example/en/73 buy-pills.example/order cheap-drugs.example/en/20
    cheapmeds.example/sale viagra-online.example/buy replica-bags.example/sale www.adult-videos.example/en/36 adultcams.example/live
    sex-chat.example/en/45 xxx-videos.example/hd porn-tube.example/en/81 nude-cams.example/live dating-girls.example/en/29
    spammer.example/en/11 seo-links.example/out backlinks-farm.example/en/70 linkspam.example/post www.ad-banner.example/click
    popads.example/en/58 adserver.example/banner ads-click.example/en/16 pixel-track.example/t click-tracker.example/en/92
    payday-cash.example/apply loans-online.example/en/24 crypto-profit.example/invest forex-cash.example/en/38 cracked-keys.example/free
""".split())
KEPT_URLS = tuple(f"http://{name}" for name in """
    www.city-library.example/en/books news.morning-post.example/2021/05/story blog.gardening.example/roses university.example/physics/lecture-3
    docs.toolbox.example/manual/install museum.example/es/arte weather.example/forecast www.recipes.example/fr/tarte
    forum.bikes.example/thread/812 history-society.example/de/archiv science.example/articles/42.html m.travel-notes.example/en/lisbon
    blog.theatre.example/reviews school.example/homework/maths health-institute.example/advice www.parliament.example/debates/19
    music-theory.example/lessons birds.example/species/heron www.harbour.example/timetable novels.example/en/chapter/7
    astronomy.example/moons local-news.example/council www.carpentry.example/joints rivers.example/de/map
    blog.translation.example/es/guia chess.example/openings m.the-other-theory.example/en/671 www.northern-trains.example/en/88
    m.weather-station.example/en/41 blog.the-baker.example/bread gardeners-club.example/en/12 www.stonebridge.example/history
    m.lighthouse.example/en/9 oceans.example/currents www.thermal-physics.example/en/5 forestry.example/oak m.farmers-market.example/en/3
    www.winter-sports.example/ski windmills.example/en/2 freedom-of-press.example/report www.trackandfield.example/results
    railway-tracks.example/gauge adult-education.example/courses www.pharmacy-school.example/en/6 betterhomes.example/insulation
    alphabet.example/letters www.roads.example/maps threads.example/weaving m.clinic.example/en/4 linked-data.example/spec
    blog.mathematics.example/en/7 www.geography.example/en/1 pottery.example/glaze m.orchestra.example/tickets heritage.example/castles
    www.court-records.example/de/2020 language-learning.example/fr/verbes m.another-thing.example/en/8 software.example/download
    www.cycling-club.example/routes poems.example/es/1 m.volcanoes.example/en/33 textiles.example/wool www.free-software.example/licence
    cinema.example/programme m.fisheries.example/en/17 www.bridges.example/design statistics.example/tables blog.kitchen.example/soup
    m.theorem.example/en/52 www.thethird.example/en/64 then-and-there.example/en/31 m.north-theatre.example/en/27 blog.thinking.example/en/90
    m.method.example/en/18 www.weathered.example/en/73 thesis.example/en/20 m.authors.example/en/36 rather-other.example/en/45
    www.monthly.example/en/81 m.earthworks.example/en/29 nation-and-station.example/en/11 education.example/en/70 www.tradition.example/en/58
    m.birth-and-health.example/en/16 motherland.example/en/92 www.fathers.example/en/24 m.athletics.example/en/38 leather-work.example/en/66
    www.observatory.example/stars hospital.example/visitors m.archaeology.example/en/13 parks.example/trails www.engineering.example/bridges
    library-of-maps.example/en/55 m.philosophy.example/en/47 grammar.example/verbs www.choir.example/concerts townhall.example/meetings
    m.botany.example/en/77 www.insurance-guide.example/claims bakery.example/menu m.economics.example/en/84 www.railways.example/tickets
    kindergarten.example/songs m.geology.example/en/69 www.newspaper.example/archive sailing.example/knots publisher.example/novels
""".split())


def labelled_urls(like: DataFrame) -> DataFrame:
    """The package's table of ``url`` and ``blocked`` (0.0 or 1.0), in the session of ``like``."""
    rows = [(u, 1.0) for u in BLOCKED_URLS] + [(u, 0.0) for u in KEPT_URLS]
    return like.sparkSession.createDataFrame(rows, "url string, blocked double")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for a null or a text without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def _ngrams() -> SQLTransformer:
    grams = ", ".join(
        f"transform(sequence(1, greatest(length(_text) - {n - 1}, 1)), i -> substr(_text, i, {n}))" for n in NGRAMS)
    return SQLTransformer(statement=f"""
        SELECT * EXCEPT (_text), array_distinct(concat({grams})) AS _grams
        FROM (SELECT *, concat('^', host, '|', path, '$') AS _text FROM __THIS__)""")


def train(labelled: DataFrame) -> PipelineModel:
    """Model of ``blocked`` from ``url``; null labels are left out."""
    host, path = url_parts(F.col("url"))
    rows = labelled.where("blocked IS NOT NULL").select("blocked", host.alias("host"), path.alias("path"))
    return Pipeline(stages=[
        _ngrams(), HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="blocked", probabilityCol="_probability",
                           rawPredictionCol="_raw", predictionCol="_prediction", regParam=0.002, maxIter=50,
                           standardization=False),
    ]).fit(rows)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule ``domain/path`` fits the domain and its subdomains where the url's path starts with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model: PipelineModel) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``p_blocked`` for each row of ``pages``.

    ``rules`` are pairs of ``allow`` or ``block`` and ``domain/path``. The longest fitting rule decides;
    without one, the model does and ``rule`` is null. Null urls and texts without ``://`` have an empty
    host and path, fit no rule and are judged by the model like any other.
    """
    host, path = url_parts(F.col("url"))
    scored = model.transform(pages.select("page_id", host.alias("host"), path.alias("path")))
    p = vector_to_array("_probability")[1]
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (scored.select("page_id", "host", "path", rule.alias("_rule"), p.alias("p_blocked"))
            .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(F.col("p_blocked") > 0.5, "block").otherwise("allow")).alias("verdict"),
                    "p_blocked"))
