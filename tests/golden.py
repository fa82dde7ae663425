"""A dozen hand-made invoice lines pinning the cleaning, fingerprint and star
rules (made up for the tests; not real sales)."""

import datetime as dt

from tillstar.schemas import EXPORT_SCHEMA

T = dt.datetime

GOLDEN_ROWS = [
    (1, "f1", "700001", "10001", "RED MUG", 6.0, T(2011, 5, 1, 5, 59, 59), 2.5, 12001.0, "France"),
    (2, "f1", "700001", "10001", "RED MUG", 6.0, T(2011, 5, 1, 5, 59, 59), 2.5, 12001.0, "France"),
    (3, "f1", "700001", "10001", " red mug ", 6.0, T(2011, 5, 1, 5, 59, 59), 2.5, 12001.0, "France"),
    (4, "f1", "700002", "10002A", '7" FRAME, OAK', 2.0, T(2011, 5, 2, 6, 0, 0), 1.005, 12002.0, "Spain"),
    (5, "f1", "700003", "10001", "RED MUG", 2.5, T(2011, 9, 7, 10, 59, 0), 4.0, 12002.0, "Belgium"),
    (6, "f1", "700004", "10003", None, 3.5, T(2011, 9, 7, 11, 0, 0), 2.0, 12003.0, "France"),
    (7, "f1", "C700005", "10001", "RED MUG", -1.0, T(2011, 12, 31, 15, 59, 0), 2.5, 12001.0, "France"),
    (8, "f1", "700006", "10004", "SAMPLE", 1.0, T(2012, 2, 29, 16, 0, 0), 0.0, 12003.0, "France"),
    (9, "f1", "700007", "10001", "RED MUG", 4.0, T(2012, 3, 1, 9, 0, 0), 2.5, None, "France"),
    (10, "f1", "700008", "10001", "RED MUG", 0.0, T(2012, 3, 1, 9, 0, 0), 2.5, 12001.0, "France"),
    (11, "f1", "700009", "10001", "RED MUG", -3.0, T(2012, 3, 1, 9, 0, 0), 2.5, 12001.0, "France"),
    (12, "f1", "c700010", "10001", "RED MUG", -3.0, T(2012, 3, 1, 9, 0, 0), 2.5, 12001.0, "France"),
]

# Row number -> expected fingerprint of the kept rows.
GOLDEN_KEYS = {
    3: "ad2d8ebc207f2c0732ca01d814f7569e",
    4: "f547a8fb09c62d1ddfe19aadbd70408f",
    5: "bfc65fa1e3cc477c19292dc25a11d3e0",
    6: "eabb891e1b8c9bf73834830717d94b3c",
    7: "a6601825bfc467243a6696cfc7888973",
    8: "4bf31d2b889c454c8fa7b8b5231c6e61",
}

# Product code -> expected product key (first line of each code).
GOLDEN_PRODUCT_KEYS = {
    "10001": "ff5837a6ac9c827bca42e5d5a66fadcf",
    "10002A": "ee050cafb75aa30ddcbb06833b55bf9c",
    "10003": "60524d45f264354e7dde85d425fb9019",
    "10004": "d4c1560d8a8468d53b0e187cce152212",
}


def golden(spark):
    return spark.createDataFrame(GOLDEN_ROWS, EXPORT_SCHEMA)
