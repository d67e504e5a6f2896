from kopek.plans import campaigns


def suggested(df):
    return {r.campaign: (r.suggested_product, r.confidence) for r in df.collect()}


def test_labels_agree_with_most_classified_campaigns(spark, small):
    rows = campaigns.suggest_product_labels(spark, small).collect()
    known = [r for r in rows if r.product is not None]
    assert sum(r.product == r.suggested_product for r in known) >= 0.75 * len(known)
    assert {r.suggested_product for r in rows} <= {r.product for r in known}
    assert all(0 <= r.confidence <= 1 for r in rows)
    assert len({r.campaign for r in rows}) == len(rows)


def test_the_label_on_most_rows_counts(spark):
    # Made-up rows: a tie, a majority of unclassified rows, and no label at all.
    rows = [("a", "Карты")] * 2 + [("a", "Вклады")] * 2 + [("b", "НД")] * 3 + [("b", "Карты")] + [("c", "0"), ("c", "НД")]
    got = campaigns.campaign_labels(spark.createDataFrame(rows, "campaign string, product string"))
    assert {r.campaign: r.product for r in got.collect()} == {"a": "Вклады", "b": "Карты", "c": None}


def test_a_campaign_never_shapes_its_own_suggestion(spark):
    # Made-up names; one campaign is spelled in four ways.
    spellings = ["c9_msk_cards", " c9_msk_cards", "c9_msk_cards-flayt", "c9_msk_cards-flayt\u00a0"]
    others = [("c1_msk_cards", "Карты"), ("c2_spb_cards", "Карты"), ("c3_msk_loans", "Кредиты"),
              ("c5_rf_loans", "Кредиты"), ("c4_spb_loans_x", None)]
    schema = "campaign string, product string"
    results = []
    for own in ("Карты", "Вклады", None):
        df = spark.createDataFrame([(s, own) for s in spellings] + others, schema)
        got = suggested(campaigns.suggest_labels(df))
        results.append({got[s] for s in spellings})
        assert got["c4_spb_loans_x"][0] == "Кредиты"
    assert results[0] == results[1] == results[2] and len(results[0]) == 1
    assert results[0].pop()[0] == "Карты"


def test_without_other_labels_there_is_no_suggestion(spark):
    df = spark.createDataFrame([("c1_x", "Карты"), ("c1_x ", "Карты")], "campaign string, product string")
    assert set(suggested(campaigns.suggest_labels(df)).values()) == {(None, None)}
    alone = spark.createDataFrame([("", None), ("c1", "Карты")], "campaign string, product string")
    assert suggested(campaigns.suggest_labels(alone)) == {"": ("Карты", 1.0), "c1": (None, None)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_the_closest_name_with_the_same_digits_is_suggested(spark):
    # Made-up names: suffixes, swapped letters, Cyrillic, ties, and names without digits.
    wanted = ["c7_msk-flayt", "c8_mks_ad", "c9_спб_поиск", "brand", "", "c1", "x5", "c44_a"]
    known = [("c7_msk", 5), ("c8_msk", 9), ("c8_msk_ad", 1), ("c9_спб_поис", 1), ("c9_спб_поиск ", 2), ("brant", 3),
             ("brend", 3), ("a5", 1), ("b5", 1), ("c4_a", 10), ("c44_abcdefgh", 10), ("c1_0", 1)]
    digits = lambda s: "".join(c for c in s if c in "0123456789")
    expected = {}
    for a in wanted:
        near = [(edits(a, b), -cost, b) for b, cost in known if digits(a) == digits(b) and 2 * edits(a, b) <= max(len(a), len(b))]
        if near:
            n, _, b = min(near)
            expected[a] = (b, n, 1 - n / max(len(a), len(b)))
    got = campaigns.closest_names(
        spark.createDataFrame([(a,) for a in wanted], "campaign string"),
        spark.createDataFrame(known, "campaign string, cost_cents long"),
    ).collect()
    assert {r.campaign: (r.suggested_campaign, r.edits, r.score) for r in got} == expected
    assert expected["c7_msk-flayt"][0] == "c7_msk" and expected["brand"][0] == "brant" and "c44_a" not in expected


def test_every_unmatched_campaign_has_one_row(spark, small):
    rows = campaigns.suggest_outcome_matches(spark, small).collect()
    assert len({r.campaign for r in rows}) == len(rows) > 0
    assert all(r.rows > 0 and (r.score is None) == (r.suggested_campaign is None) for r in rows)
