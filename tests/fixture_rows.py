"""Hand-written passage rows pinning the selection, dedup and aggregation rules.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from topictrends import schema as S
from topictrends.plans.request import Request

NAN = float("nan")


def tag(label, score):
    return {"label": label, "score": score}


# (id, sequence, ticker, speaker, text, score, quarter label, tags)
ROWS = [
    (1, 1, "AAA", "ann", "a", 1.0, "2020 Q2", [tag("Earnings", 0.90)]),
    (1, 2, "AAA", "ann", "a", 1.0, "2020 Q2", [tag("Earnings", 0.95)]),
    (1, 3, "AAA", "ann", "a", 3.0, "2020 Q2", [tag("Earnings", 0.95)]),
    (1, 4, "AAA", "bob", "b", 2.0, "2020 Q2", [tag("Macro", 0.91), tag("Earnings", 0.99)]),
    (1, 5, "AAA", "bob", "c", 4.0, "2020 Q2", [tag("Earnings", 0.89)]),
    (1, 6, "AAA", "bob", "c", 4.0, "2020 Q2", [tag("Macro", 0.92)]),
    (2, 1, "BBB", None, "d", 5.0, "2021 Q1", [tag("Earnings", 1.0)]),
    (2, 2, "BBB", None, "d", 5.0, "2021 Q1", [tag("Earnings", 1.0)]),
    (2, 3, "BBB", "cy", "e", NAN, "2021 Q1", [tag("Earnings", 0.95)]),
    (3, 1, "CCC", "dee", "f", None, "2020 Q4", [tag("Earnings", 0.95)]),
    (3, 2, "CCC", "dee", "g", 1.0, "2020 Q4", []),
    (3, 3, "CCC", "dee", "h", 1.0, "2020 Q4", None),
    (3, 4, "CCC", "dee", "i", 1.0, "2020 Q4", [tag("Dividend", 0.99), tag("IPO", 0.10)]),
    (4, 1, "DDD", "eve", "j", 1.0, "2020 Q3", [tag("Earnings", 0.99)]),
    (5, 1, "AAA", "ann", "k", 1.0, "2020 Q1", [tag("Earnings", 0.99)]),
    (6, 1, "AAA", "ann", "l", 1.0, "2021 Q2", [tag("Earnings", 0.99)]),
]

REQUEST = Request(
    request_id=1,
    groups=(("Tech", ("AAA", "BBB")), ("Banks", ("BBB", "CCC"))),
    topics=("Earnings", "Macro", "IPO"),
    start_year=2020,
    start_quarter="Q2",
    end_year=2021,
    end_quarter="Q1",
    threshold=0.9,
    measure="avg_fs_stress_score",
    grouping="Topics",
)


def utterance(id_, seq, ticker, speaker, text, score, label, tags, **over):
    year, quarter = (int(label[:4]), label[5:]) if label else (None, None)
    row = {
        "id": id_, "sequence": seq, "ticker": ticker, "label": "answer", "date": dt.date(2020, 1, 1),
        "quarter": quarter, "year": year, "speaker": speaker, "title": "role", "text": text,
        "fs_stress_score": score, "calendar_year": year, "calendar_quarter": quarter,
        "calendar_year_quarter": label, "created_at": dt.datetime(2020, 1, 2), "topics": tags,
    }
    row.update(over)
    return row


def frame(spark, rows=ROWS, **over):
    return spark.createDataFrame([utterance(*r, **over) for r in rows], S.UTTERANCES)
