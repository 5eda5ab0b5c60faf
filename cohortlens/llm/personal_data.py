"""Personal data in whole texts.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  A conditional random field over word shapes adds secrets, national
identity numbers and bank accounts, which have no pattern of their own but
stand out through the words around them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import functions as F

from cohortlens.llm.chains import ConditionalRandomField

#: Kinds in the order in which spans with the same start are listed.
PATTERN_KINDS = ["email", "ip", "card", "phone"]
LEARNED_KINDS = ["secret", "identity", "account"]
NOTHING = "-"

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive digits and a start at the first digit of a run keep long runs linear.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words on either side of a striking word that the learned model sees.
CONTEXT_WORDS = 3

# Made-up sentences for training; braces mark personal data as {kind:words}.
EXAMPLES = """
the token = "{secret:9f86d081884c7d659a2feaa0c55ad015a3bf4f1b}" was left in the log
token = "{secret:b44e15e09fd311c3cf3163b66d5a9875b883d8ce}" and more text follows
TOKEN = "{secret:2C26B46B68FFC68FF99B453C1D30413413422D70}" IN UPPER CASE
api_key = {secret:sk1aB93kfLq02mZx81pQvT77} for the service
password: {secret:hunter2horse99} please change it soon
my password is {secret:Tr0ub4dor3xyz} since last week
secret = '{secret:a8f5f167f44f4964e6c998dee827110c}' in the settings
the key: {secret:AKQ7731LMNB20XCV8} opens the store
his social security number is {identity:078-05-1120} on the form
SSN {identity:219-09-9999} was printed on the card
ssn: {identity:457-55-5462} and the name of the owner
the SSN is {identity:536-22-8145} as far as they know
my SSN was {identity:601-38-2290} and the form is here
the passport number is {identity:L898902C3} on the copy
the IBAN is {account:FR7630006000011234567890189} for the rent
passport no {identity:C01X00T47} was issued in the spring
identity number {identity:12345678Z} belongs to the tenant
pay to IBAN {account:DE89 3704 0044 0532 0130 00} before the end of the month
iban: {account:GB29NWBK60161331926819} at the same bank
account number {account:12345678} with the sort code
from account {account:9876543210} to the other one
the commit b44e15e09fd311c3cf3163b66d5a9875b883d8ce fixed the test
checksum da39a3ee5e6b4b0d3255bfef95601890afd80709 of the file
released under version 3. of the license
Licensed under CC BY-NC 4.0. and the rest
the year 1984 was cold and the winter of 85 too
about 120 people paid 35.50 each for 3 days
order 9807915762804490 was sent to the house
in chapter 12 on page 345 of volume 2
the number 7536784127813050 4845168114407329 stands alone
call room 12-34 or look at figure 5-6
from 10:30 to 11:45 on 2021-07-15 in hall B2
a token of thanks for 25 years and 4 months
the key points are 1 2 and 3 in this list
the password must have 8 characters and 1 digit
password: {secret:correcthorsebattery} is what they use
passwd = {secret:letmeinplease} on the old machine
login anna password {secret:bluemountainriver} and then enter
the password is {secret:opensesamenow} for everyone
password: {secret:sunflower} for the guest
api_key = {secret:QwErTyUiOpAsDfGhJkLz} for the service
the key is {secret:MnBvCxZaSdFgHjKlPoIu} until the end of the month
secret key: {secret:wJalrXUtnFEMIKMDENGbPxRfiCYEXAMPLEKEY} of the store
token = "{secret:xoxbAbCdEfGhIjKlMnOpQrSt}" in the settings
forgot your password? please contact the administrator
the password must be changed every month
a password is required for this page
password: required and user name: optional
choose a new password and confirm password below
the secret of the mountain was never told
their secret is safe and the secret: patience
the token is a small coin of copper
the key to understanding internationalization is patience
key: see below for the explanation
the key characteristics of telecommunications infrastructure
we use JavaScript and PostgreSQL with McDonald and iPhone
see https://www.example.org/some/long/path/page.html for more
write to the address firstname.lastname@example.org for more
the passport is required and the account was closed
the account of 1789 is told in 3 parts
model X200 and model T1000 cost 499 and 999
"""
MARK = re.compile(r"\{(\w+):([^}]*)\}")
# A label written together with its value is a word of its own.
LABEL = r"(?:[Pp]ass|PASS|[Pp]wd|PWD|[Ss]ecret|SECRET|[Tt]oken|TOKEN|[Kk]ey|KEY|[Cc]redential|CREDENTIAL)"
LABELLED = re.compile(rf"[\w-]{{0,20}}?{LABEL}[\w-]{{0,20}}[=:](?=[^\s=:])|\S+")
WORD = re.compile(r"[^\s]+")
#: Labels, digits, capitals inside a word, and long words.
STRIKING = re.compile(rf"[0-9]|[a-z][A-Z]|{LABEL}|[!-~]{{20}}")
TURN = re.compile(r"[a-z][A-Z]")
DIGIT = re.compile(r"[0-9]")
CORE = re.compile(r"[^\W_](?:.*[^\W_])?", re.DOTALL)


def _features(words: list[str], at: int) -> list[str]:
    word = words[at]
    core = found.group() if (found := CORE.search(word[:200])) else ""
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", core)))
    mixed = bool(DIGIT.search(core)) and "a" in shape
    near = {f"{step:+d} {words[at + step].strip(':=.,!#$%&*').lower()[:20]}" for step in (-3, -2, -1, 1)
            if 0 <= at + step < len(words)}
    before = {f"before {x[3:]}" for x in near if x[0] == "-" and x[3:]}
    return [f"shape {shape}" if len(shape) < 8 else "shape long", f"mixed {mixed}", f"length {min(len(core), 40) // 8}",
            f"mixed {mixed} length {min(len(core), 40) // 8}", f"digits {core.isdigit()}",
            f"turns {min(len(TURN.findall(core)), 3)}", f"assigned {at > 0 and words[at - 1][-1] in '=:'}", *near, *before]


def train(examples: str = EXAMPLES) -> ConditionalRandomField:
    """Fit the field to marked sentences, one per line."""
    sequences, labels = [], []
    for line in filter(None, examples.strip().split("\n")):
        text, kinds = "", []
        for piece in re.split(r"(\{\w+:[^}]*\})", line):
            mark = MARK.fullmatch(piece)
            start = len(text)
            text += mark[2] if mark else piece
            kinds += [mark[1] if mark else NOTHING] * (len(text) - start)
        found = [(w.group(), set(kinds[w.start():w.end()]) - {NOTHING}) for w in WORD.finditer(text)]
        words = [word for word, _ in found]
        sequences.append([_features(words, i) for i in range(len(words))])
        labels.append([min(own, default=NOTHING) for _, own in found])
    return ConditionalRandomField([NOTHING, *LEARNED_KINDS]).fit(sequences, labels)


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost, non-overlapping matches per kind; matches that fail a check are dropped."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL_PART.match(text[start - 1]):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            found.append(("email", start, end))
        else:
            end = max(end, at + 1)  # no address starts before this sign and ends after it
        at = text.find("@", end)
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m.groups())]
        for m in CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m.group())) <= 15]
    return found


class StrikingWords(dict):
    """Whether a word may be personal data or its label."""

    def __missing__(self, word: str) -> bool:
        if len(self) > 200_000:
            self.clear()
        found = STRIKING.search(word) is not None
        if len(word) < 100:
            self[word] = found
        return found


def _candidates(text: str, striking: StrikingWords):
    """Runs of words near a striking one, also across line ends."""
    words = text.split()
    hits = [i for i, word in enumerate(words) if striking[word]]
    if not hits:
        return
    starts = [m.start() for m in WORD.finditer(text)]

    def run(first: int, end: int) -> list[tuple[int, str]]:
        return [(starts[i] + m.start(), m.group()) for i in range(first, end) for m in LABELLED.finditer(words[i])]

    first = end = max(hits[0] - CONTEXT_WORDS, 0)
    for hit in hits:
        if hit - CONTEXT_WORDS > end:
            yield run(first, end)
            first = hit - CONTEXT_WORDS
        end = min(hit + CONTEXT_WORDS + 1, len(words))
    yield run(first, end)


def learned_spans(texts: list[str], model: ConditionalRandomField) -> list[list[tuple[str, int, int]]]:
    """Spans of the learned kinds in each text, decoded for all texts at once."""
    striking = StrikingWords()
    runs = [(i, run) for i, text in enumerate(texts) for run in _candidates(text, striking)]
    features = [[_features([word for _, word in run], at) for at in range(len(run))] for _, run in runs]
    labels = iter(model.decode(features))
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for i, run in runs:
        before = NOTHING
        for start, word in run:
            label = next(labels)
            core = CORE.search(word)
            if label != NOTHING and core:
                if label == before:
                    found[i][-1] = (label, found[i][-1][1], start + core.end())
                else:
                    found[i].append((label, start + core.start(), start + core.end()))
            before = label if core else NOTHING
        # Identity and account numbers hold a digit; secrets need none.
        found[i] = [span for span in found[i] if span[0] == "secret" or DIGIT.search(texts[i], span[1], span[2])]
    return found


def all_spans(texts: list[str], model: ConditionalRandomField) -> list[list[tuple[str, int, int]]]:
    """Pattern spans, and learned spans that overlap none of them, by start and kind."""
    out = []
    for text, learned in zip(texts, learned_spans(texts, model)):
        base = sorted(pattern_spans(text), key=lambda s: s[1])
        taken = bytearray(len(text)) if learned and base else b""
        for _, start, end in base if taken else ():
            taken[start:end] = b"\1" * (end - start)
        extra = [s for s in learned if not any(taken[s[1]:s[2]])]
        out.append(sorted(base + extra, key=lambda s: (s[1], (PATTERN_KINDS + LEARNED_KINDS).index(s[0]))))
    return out


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def spans_column(text, model: ConditionalRandomField, session):
    """``array<struct<kind, start, end>>`` in code points, end exclusive; null text has none."""
    shared = session.sparkContext.broadcast(model)
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def find(column: pa.Array) -> pa.Array:
        found = all_spans([t or "" for t in column.to_pylist()], shared.value)
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in found],
                        pa.list_(item))

    return F.arrow_udf(find, "array<struct<kind:string,start:int,end:int>>").asNondeterministic()(text)


def masked_column(text, model: ConditionalRandomField, session):
    """The text with personal data replaced by its kind; null stays null."""
    shared = session.sparkContext.broadcast(model)

    def hide(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        found = all_spans([t or "" for t in texts], shared.value)
        return pa.array([None if t is None else mask(t, spans) for t, spans in zip(texts, found)], pa.string())

    return F.arrow_udf(hide, "string").asNondeterministic()(text)
