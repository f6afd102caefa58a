"""Stores matched by turnover, beside a search through all stores."""

from tillbook.operators.promo_effect import matches


def test_nearest_store_not_using_the_promotion(spark):
    # Made-up turnovers with many ties; P4 is used everywhere.
    turnover = {"a": 0, "b": 0, "c": 0, "d": 5, "e": 10, "f": 10, "g": 15, "h": 40}
    using = {"P1": "bdh", "P2": "abcef", "P3": "defgh", "P4": "abcdefgh", "P5": "g"}
    want = {(promo, s, min((o for o in turnover if o not in own), key=lambda o: (abs(turnover[o] - turnover[s]), o)))
            for promo, own in using.items() if len(own) < len(turnover) for s in own}
    uses = spark.createDataFrame([(p, s) for p, own in using.items() for s in own], "promo_id string, plant string")
    stores = spark.createDataFrame(list(turnover.items()), "plant string, turnover long")
    assert {tuple(r) for r in matches(uses, stores).collect()} == want
