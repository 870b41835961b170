"""Break-ins that the access log shows: guessed passwords and the accounts
opened with them or by clients that bypassed the site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.timefmt import utc_floor
from logwarden.operators import web
from logwarden.operators.scan import running_max_before, with_neighbours
from logwarden.sources.tables import read_table

# Failed logins in a row that make the next login a guessed one.
GUESSES = 10
PROFILE_OF = r"^/profile\?user_id=([0-9]+)"
ORDER = ("ts", "record_id")


def opened_account(url: Column) -> Column:
    """The user id of a profile page, as text; null for other pages."""
    return F.when(url.rlike(PROFILE_OF), F.regexp_extract(url, PROFILE_OF, 1))


def _minute() -> Column:
    return utc_floor(F.col("ts"), web.STREAK_BUCKET_SECONDS)


def with_guessed(events: DataFrame, threshold: int = GUESSES) -> DataFrame:
    """Access events with their failed-login streak (``count``), their
    client's events ``before`` and ``after``, and whether they are a login
    that succeeded right after ``threshold`` failed ones or more."""
    around = with_neighbours(web.failed_login_streak(events), ["ip"], ORDER, _minute(), ["url", "count"])
    succeeded = (F.col("url") == web.LOGIN_URL) & (F.col("status") == 302)
    return around.withColumn("guessed", F.coalesce(succeeded & (F.col("before.count") >= threshold), F.lit(False)))


def guessed(events: DataFrame, threshold: int = GUESSES) -> DataFrame:
    """The guessed logins, each with the time of the first guess and the
    account whose profile the client opened next."""
    first = F.when(F.col("count") == 1, F.col("ts"))
    # A streak's first guess is the newest one before the login: the rest of the log isn't needed to find it.
    rows = with_guessed(events, threshold).where("guessed or count = 1").withColumn("_first", first)
    started = running_max_before(rows, ORDER, _minute(), "_first", "started", ["ip"])
    return started.where("guessed").select("record_id", "ip", "started", "ts", F.col("before.count").alias("guesses"),
                                           opened_account(F.col("after.url")).alias("account"))


def exposed(events: DataFrame, threshold: int = GUESSES) -> DataFrame:
    """Accounts whose profile was shown to a client whose last login was a
    guessed one, or else to one that came past the site's own pages."""
    account = opened_account(F.col("url"))
    login = F.when(F.col("url") == web.LOGIN_URL, F.struct("ts", "record_id", "guessed"))
    rows = (with_guessed(events, threshold).withColumns({"account": account, "_login": login})
            .where("_login is not null or (account is not null and status = 200)"))
    views = running_max_before(rows, ORDER, _minute(), "_login", "_last_login", ["ip"]).where("account is not null")
    bypass = web.label_v2(F.col("count"), F.col("status"), F.col("referrer"), F.col("url")) == 2
    way = F.when(F.col("_last_login.guessed"), F.lit("brute force")).when(bypass, F.lit("bypass"))
    return (views.withColumn("way", way).where("way is not null").groupBy("account", "ip", "way")
            .agg(F.count(F.lit(1)).alias("views"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return web.parse_access_strict(read_table(spark, base_dir, "web_access"))


def guessed_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brute-force attacks that worked, and the account each one opened."""
    return guessed(_events(spark, base_dir))


def exposed_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which accounts were opened by attackers, by whom, how often and when."""
    return exposed(_events(spark, base_dir))
