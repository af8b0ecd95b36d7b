from pyspark.sql import functions as F

from wardbook.llm.pseudonyms import permuted, pseudonymised, with_pseudonyms

# Personal values made up for this test.
PERSONAL = {
    "card": "4111111111111111", "spaced card": "4111 1111 1111 1111", "phone": "+1 (269) 555-3296", "plain phone": "269-555-3296",
    "ip": "42.144.35.254", "date": "1987-02-28", "dotted date": "28.02.1987", "email": "bo.Sbt42@mail8.example.com",
}
CLEAN = ["", "...", "4111111111111112", "2020-13-45", "999.1.1.1", "version 1.2.3.4.5", "a@b", "a1b2c3 12345 9-9", "x" * 70_000,
         "3.14159 and 20000101", "0641917ea4e9feb9cda83477b57ac2654884f485", "@" * 3000, "1" * 60_000]


def luhn(digits):
    total = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(map(int, reversed(digits))))
    return total % 10 == 0


def test_values_keep_their_format_and_can_be_turned_back(spark):
    texts = [f"See {v}, or {v}." for v in PERSONAL.values()] + [" ".join(PERSONAL.values())]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    new = pseudonymised(F.col("text"), "k")
    rows = frame.select("text", new.alias("new"), pseudonymised(new, "k", back=True).alias("old"),
                        pseudonymised(F.col("text"), "other").alias("other")).collect()
    shape = lambda t: [("9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c) for c in t]
    for row in rows:
        assert row.old == row.text and row.other != row.new
        assert not any(v in row.new for v in PERSONAL.values())
        if "42.144" not in row.text:  # an address may get shorter
            assert shape(row.new) == shape(row.text)
    found = dict(zip(PERSONAL, (r.new[4:].split(", or ") for r in rows)))
    assert all(a + "." == b for a, b in found.values())
    assert luhn(found["card"][0]) and found["spaced card"][0].replace(" ", "") == found["card"][0]
    assert all(0 <= int(x) < 256 for x in found["ip"][0].split("."))
    assert found["dotted date"][0] == ".".join(reversed(found["date"][0].split("-")))
    assert rows[-1].new == " ".join(v[0] for v in found.values())


def test_phone_numbers_with_any_area_and_exchange_code(spark):
    phones = [f"{start}{area}{end} {exchange}-7713" for start, end in (("+1 (", ")"), ("", ""), ("1-", ""))
              for area in ("017", "117", "900") for exchange in ("055", "155", "555")]  # made up for this test
    frame = spark.createDataFrame([(f"Call {p}.",) for p in phones], "text string")
    new = pseudonymised(F.col("text"), "k")
    for row in frame.select("text", new.alias("new"), pseudonymised(new, "k", back=True).alias("old")).collect():
        assert row.new != row.text == row.old


def test_cards_are_found_beside_other_numbers(spark):
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005",
             "41 11 11 11 11 11 11 11"]  # well-known test numbers, with neighbours made up for this test
    behind = ["12/27", "123", "1227", "97.51.17.173", "28.02.1987", "1987-02-28", "017-555-7713", "5500 0000 0000 0004"]
    rows = [(f"{c} {b}", c, b) for c in cards for b in behind] + [(f"{n} {c}", c, "") for c in cards[:3] for n in ("5", "123")]
    rows += [(f"6304 {i:04} 0000 0000 {c}", "", "") for i in range(20) for c in range(100, 1000, 97)]
    new = pseudonymised(F.col("text"), "k")
    frame = spark.createDataFrame(rows, "text string, card string, behind string")
    for row in frame.select("*", new.alias("new"), pseudonymised(new, "k", back=True).alias("old")).collect():
        assert row.old == row.text
        if row.card:
            assert row.card not in row.new, row
            assert row.new.endswith(row.behind) == (len(row.behind) < 6), row


def test_numbers_and_dates_of_other_countries(spark):
    # made up for this test
    values = ["+44 20 7946 0958", "+49 30 901820", "+33 1 42 68 53 00", "+34 912 345 678", "+442079460958", "123-45-6789",
              "02/28/1987", "28/02/1987", "31/12/1999", "12/11/1999", *(f"{d}/05/2001" for d in range(10, 32))]
    new = pseudonymised(F.col("text"), "k")
    frame = spark.createDataFrame([(f"Ask {v}, not +5 or 1/2.",) for v in values], "text string")
    for row in frame.select("text", new.alias("new"), pseudonymised(new, "k", back=True).alias("old")).collect():
        assert row.new != row.text == row.old and len(row.new) == len(row.text)
        assert row.new.endswith(", not +5 or 1/2.") and row.new[:7] == row.text[:7] or "+" not in row.text[:6]


def test_clean_texts_stay(spark):
    frame = spark.createDataFrame([(t, 1) for t in [*CLEAN, None]], "text string, key int")
    result = with_pseudonyms(frame, "k")
    assert result.columns == frame.columns
    assert [r.text for r in result.collect()] == [*CLEAN, None]
    assert with_pseudonyms(frame.limit(0), "k").count() == 0


def test_permutation_meets_every_value_once(spark):
    frame = spark.range(7 * 11).select(permuted(
        F.array(F.floor(F.col("id") / 11).cast("bigint"), F.col("id") % 11), F.array(F.lit(7), F.lit(11)), "k", "pair").alias("v"))
    values = {tuple(r.v) for r in frame.collect()}
    assert values == {(a, b) for a in range(7) for b in range(11)}
