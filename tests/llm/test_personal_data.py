import random
import re

from pyspark.sql import functions as F

from cohortlens.llm import jobs, personal_data as pd_

MODEL = pd_.train()


def plain_spans(text):
    """The patterns as they are stated, without care for speed."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m.group())
        if 14 <= len(digits) <= 19 and pd_.passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= len(re.findall("[0-9]", m.group())) <= 15]
    return sorted(found)


def test_patterns_equal_the_plain_ones():
    rng = random.Random(4)  # random strings of the characters that matter, made up for the test
    for _ in range(20_000):
        text = "".join(rng.choices("a.@-+ 10()%é", weights=[4, 4, 3, 2, 1, 2, 5, 4, 1, 1, 1, 1], k=rng.randrange(45)))
        assert sorted(pd_.pattern_spans(text)) == plain_spans(text), text


def test_luhn():
    assert pd_.passes_luhn("4111111111111111") and not pd_.passes_luhn("4111111111111112")


def test_learned_kinds_and_mask():
    # Made-up secrets and numbers.
    text = 'and then token = "0123456789abcdef0123456789abcdef01234567" or so.\nHer SSN is 123-45-6789, the year 1999.'
    spans = pd_.all_spans([text, "a plain text with 12 words and 3 dogs", ""], MODEL)
    assert [(kind, text[a:b]) for kind, a, b in spans[0]] == [
        ("secret", "0123456789abcdef0123456789abcdef01234567"), ("identity", "123-45-6789")]
    assert spans[1:] == [[], []]
    assert pd_.mask(text, spans[0]) == 'and then token = "[SECRET]" or so.\nHer SSN is [IDENTITY], the year 1999.'
    assert pd_.mask("abcdef", [("card", 1, 4), ("phone", 2, 5)]) == "a[CARD]f"


def test_secrets_of_letters_and_labels_on_the_line_above():
    # Made-up secrets.
    texts = ["password: horsestaplebattery", "see the notes\nPassword:\npurplemonkeydish\nand more",
             "password=greenmonkeydishwasher and so on", "SSN\n123-45-6789\nname",
             "She lost her password yesterday. The secret ingredient is cinnamon.", "The key differences between GitHub and YouTube",
             "the api key is QzXcVbNmAsDfGhJkLpOi now"]
    found = [[(kind, text[a:b]) for kind, a, b in spans] for text, spans in zip(texts, pd_.all_spans(texts, MODEL))]
    assert found == [[("secret", "horsestaplebattery")], [("secret", "purplemonkeydish")],
                     [("secret", "greenmonkeydishwasher")], [("identity", "123-45-6789")], [], [],
                     [("secret", "QzXcVbNmAsDfGhJkLpOi")]]


def test_odd_rows(spark):
    rows = [(None,), ("",), ("1" * 300_000,), ("a" * 300_000 + "@",), ("x@y.zz " * 2000,)]
    got = spark.createDataFrame(rows, "text string").select(
        F.size(pd_.spans_column(F.col("text"), MODEL, spark)).alias("n"),
        pd_.masked_column(F.col("text"), MODEL, spark).alias("masked")).collect()
    assert [r.n for r in got] == [0, 0, 0, 0, 2000]
    assert got[0].masked is None and got[4].masked == "[EMAIL] " * 2000


def test_job_counts(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = jobs.find_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_email == sum(kind == "email" for kind, _, _ in plain_spans(texts[r.doc_id]))
        assert r.n_card == sum(kind == "card" for kind, _, _ in plain_spans(texts[r.doc_id]))
