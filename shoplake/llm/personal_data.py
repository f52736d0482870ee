"""Personal data in texts, found by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, ``://`` schemes,
plus signs, digits and identifier cues such as ``account`` or ``token``. From
each anchor a deterministic local parser expands to the boundaries of the
e-mail address, network address, card, phone number, personal web address or
account identifier and validates it. Most text holds no anchor and is only
touched by the automaton.
"""

from __future__ import annotations

import re
import string

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]

#: Words that announce an account identifier or a credential.
CUES = ("account", "acct", "iban", "user", "login", "passport", "token", "password", "passwd", "api_key", "apikey", "secret")
SECRETS = {"token", "password", "passwd", "api_key", "apikey", "secret"}  # may hold any characters

LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A web address is personal when it names a user, before the host or in the path.
WEB = re.compile(r"://(?:[^\s/@]+@[^\s/?#\"'<>]+|[^\s/?#@\"'<>]+/(?:~|@|users?/|profile/)[^\s/?#\"'<>]+)")
SCHEME = frozenset(string.ascii_letters + string.digits + "+.-")
#: From a cue to the value it announces: "account no. ", "user_id: ", "token\": \"". Without a sign in between, only a number or an IBAN counts.
LEAD = re.compile(r"""(?:[ _-]?(?:id|no|number|name|key))?\.?["']?[ \t]{0,3}(?:(?P<sign>[:=#])[ \t]{0,3}["']?|(?=[0-9]|[A-Z]{2}[0-9]{2}))""", re.IGNORECASE)
IDENTIFIER = re.compile(r"[A-Za-z0-9_-]{6,}")
SECRET = re.compile(r"""[^\s"'<>,;]{6,}""")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")

SPANS = "array<struct<kind:string,start:int,end:int>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "+", "://"):
        found.add_word(sign, (sign, len(sign)))
    for digit in string.digits:
        found.add_word(digit, ("digit", 1))
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper(), cue.replace("key", "Key"), cue.capitalize().replace("key", "Key")}:
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def begins_word(text: str, at: int) -> bool:
    """Whether a word begins at ``at``, also one inside a name such as accessToken."""
    return not at or not text[at - 1].isalnum() or (text[at].isupper() and text[at - 1].islower())


def iban_end(text: str, at: int) -> int | None:
    """Where an IBAN that starts at ``at`` ends: the longest run of letters and digits that passes its check digits."""
    found = IBAN.match(text, at)
    end = found.end() if found else at
    while end - at >= 15:
        code = text[at:end].replace(" ", "")
        if len(code) >= 15 and not text[end : end + 1].isalnum() and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return end
        end -= 1
    return None


def account_value(text: str, at: int, cue: str) -> tuple[int, int, bool] | None:
    """The value after a cue that ends at ``at``: start, end, and whether it is an identifier or secret."""
    lead = LEAD.match(text, at)
    if not lead:
        return None
    if end := iban_end(text, lead.end()):
        return lead.end(), end, True
    value = (SECRET if cue in SECRETS and lead["sign"] else IDENTIFIER).match(text, lead.end())
    if not value or not (lead["sign"] or value[0][0].isdigit()):
        return None
    end = value.end()
    while end > value.start() and text[end - 1] in ".)]}":
        end -= 1  # closes the sentence or bracket around the value
    return value.start(), end, end - value.start() >= 6 and any(c.isdigit() for c in value[0])


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end), end exclusive, by start and then kind; none of a kind overlap."""
    spans = []
    done = dict.fromkeys(KINDS, 0)  # where the last candidate of each kind ended, valid or not
    digits_end = 0
    for last, (anchor, length) in automaton.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at < digits_end:
                continue
            digits_end = DIGITS.match(text, at).end()
            if at >= done["ip"] and (m := IP.match(text, at)):
                done["ip"] = m.end()
                parts = [p.lstrip("0") for p in m[0].split(".")]
                if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                    spans.append(("ip", at, m.end()))
            if at >= done["card"] and (m := CARD.match(text, at)):
                done["card"] = m.end()
                number = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(number) <= 19 and passes_luhn(number):
                    spans.append(("card", at, m.end()))
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                spans.append(("email", start, m.end()))
        elif anchor == "+":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                done["phone"] = m.end()
                if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans.append(("phone", at, m.end()))
        elif anchor == "://":
            start = at
            while start > done["url"] and text[start - 1] in SCHEME:
                start -= 1
            if start < at and (m := WEB.match(text, at)):
                done["url"] = m.end()
                spans.append(("url", start, m.end()))
        elif at >= done["account"] and begins_word(text, at) and (found := account_value(text, last + 1, text[at : last + 1].lower())):
            start, end, valid = found
            done["account"] = end
            if valid:
                spans.append(("account", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``personal_data``, the spans found in each whole text (code points, end exclusive).

    A null or empty text has no spans; repeated rows each get their own.
    """
    def make():
        automaton = anchors()

        def work(texts):
            return [pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t, automaton)]
                              for t in texts], ARROW_SPANS)]
        return work

    return map_texts(docs, make, f"personal_data {SPANS}", text, keep)


def personal_data_digest(spark, folder: str) -> DataFrame:
    """Per document: how many items of each base kind it holds, a digest of their spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    spans = F.col("personal_data")

    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(items):
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(spans).alias("spans"))
