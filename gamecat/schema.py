"""Column layout of a catalogue listing.

A listing has 78 fields delivered as text, in this fixed delivery order.
Landed tables add ``row_no`` (delivery position, higher is later) and
``crawled_at`` (capture time) in front of them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 integer fields, in delivery order.
INT_FIELDS = [
    "queryid", "responseid",
    "requiredage", "democount", "developercount", "dlccount", "metacritic",
    "moviecount", "packagecount", "recommendationcount", "publishercount",
    "screenshotcount", "steamspyowners", "steamspyownersvariance",
    "steamspyplayersestimate", "steamspyplayersvariance", "achievementcount",
    "achievementhighlightedcount",
]

# The 35 true/false flag fields, in delivery order.
FLAG_FIELDS = [
    "controllersupport", "isfree", "freeveravail", "purchaseavail",
    "subscriptionavail", "platformwindows", "platformlinux", "platformmac",
    "pcreqshavemin", "pcreqshaverec", "linuxreqshavemin", "linuxreqshaverec",
    "macreqshavemin", "macreqshaverec", "categorysingleplayer",
    "categorymultiplayer", "categorycoop", "categorymmo",
    "categoryinapppurchase", "categoryincludesrcsdk",
    "categoryincludeleveleditor", "categoryvrsupport", "genreisnongame",
    "genreisindie", "genreisaction", "genreisadventure", "genreiscasual",
    "genreisstrategy", "genreisrpg", "genreissimulation", "genreisearlyaccess",
    "genreisfreetoplay", "genreissports", "genreisracing",
    "genreismassivelymultiplayer",
]

# The two price fields.
PRICE_FIELDS = ["priceinitial", "pricefinal"]

# All 78 listing fields in delivery (CSV column) order.
LISTING_FIELDS = [
    "queryid", "responseid", "queryname", "responsename", "releasedate",
    "requiredage", "democount", "developercount", "dlccount", "metacritic",
    "moviecount", "packagecount", "recommendationcount", "publishercount",
    "screenshotcount", "steamspyowners", "steamspyownersvariance",
    "steamspyplayersestimate", "steamspyplayersvariance", "achievementcount",
    "achievementhighlightedcount",
    *FLAG_FIELDS,
    "pricecurrency", "priceinitial", "pricefinal",
    "supportemail", "supporturl", "abouttext", "background", "shortdescrip",
    "detaileddescrip", "drmnotice", "extuseracctnotice", "headerimage",
    "legalnotice", "reviews", "supportedlanguages", "website",
    "pcminreqstext", "pcrecreqstext", "linuxminreqstext", "linuxrecreqstext",
    "macminreqstext", "macrecreqstext",
]

# Numeric fields (integers then prices) in delivery order; these decide validity.
NUMERIC_FIELDS = [c for c in LISTING_FIELDS if c in INT_FIELDS or c in PRICE_FIELDS]

TITLE = "responsename"
DESCRIPTION = "detaileddescrip"
ROW_NO = "row_no"
CRAWLED_AT = "crawled_at"

# Raw listing schema: landing columns then 78 text fields.
RAW_SCHEMA = T.StructType(
    [T.StructField(ROW_NO, T.LongType()), T.StructField(CRAWLED_AT, T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in LISTING_FIELDS]
)

# A CSV delivery: the 78 fields only, all text, read by position.
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_FIELDS])
