"""Personal data replaced by keyed surrogates of the same type, gender, script and format.

Found are e-mail and IP addresses, telephone, card and account numbers,
access tokens, and names that follow a title (which mostly gives the gender) or
an introduction, stand in a ``From:`` line or under a letter, or come before an
e-mail address in angle brackets. A
surrogate is derived from a secret key and the normalised entity, so every
mention of an entity, in any document and spelling, gets the same one, and
the text around it stays as it was.

Derivation alone could give two entities the same surrogate, or one that is
somebody's real address. Therefore the distinct entities of the whole corpus
are checked against each other, and those in conflict derive another surrogate
until none is left. Only these few exceptions are handed to the replacing
step; all other surrogates are derived again where they are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoloop.llm.common import materialise

#: Titles that come before a name, with the gender they tell, if any.
TITLES = {
    "Mr": "m", "Herr": "m", "Herrn": "m", "Monsieur": "m", "Señor": "m", "господин": "m", "г-н": "m", "κύριος": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f", "госпожа": "f", "г-жа": "f", "κυρία": "f",
    "Sr.": "m", "M.": "m", "Señorita": "f", "Sra": "f", "Srta": "f", "Mlle": "f", "Signor": "m", "Signora": "f",
    "Dr": "given", "Prof": "given", "Professor": "given", "Mx": "given", "д-р": "given",
}
LETTERS = r"[^\W\d_]+(?:[-'’][^\W\d_]+)*"
NAMES = rf"({LETTERS})(?: ({LETTERS}))?"
NAME = re.compile(rf"(?<!\w)({'|'.join(map(re.escape, sorted(TITLES, key=len, reverse=True)))})\.? (?:(?:Dr|Prof)\.? )*+{NAMES}")
TITLE_MARKS = [f"{title}{dot} " for title in TITLES for dot in ("", ".")]
#: What else comes before a name, in lower case: introductions, the sender of a letter, and its last words.
INTRODUCTIONS = ["my name is", "mein name ist", "ich heiße", "je m'appelle", "je m’appelle", "mon nom est", "me llamo", "mi nombre es", "mi chiamo", "меня зовут", "με λένε"]
SENDERS = ["from:", "von:", "от:"]
CLOSINGS = ["regards", "sincerely", "yours truly", "yours faithfully", "best wishes", "freundlichen grüßen", "viele grüße", "cordialement", "atentamente", "un saludo", "с уважением"]
NAME_CUES = [
    (INTRODUCTIONS, re.compile(rf"(?<!\w)(?i:{'|'.join(INTRODUCTIONS)}) {NAMES}")),
    (SENDERS, re.compile(rf"^(?i:{'|'.join(SENDERS)})[ \t]*[\"']?{NAMES}", re.M)),
    (CLOSINGS, re.compile(rf"(?i:{'|'.join(CLOSINGS)})[,.!]?[ \t]*\r?\n\s*{NAMES}[ \t]*\r?$", re.M)),
    (["<"], re.compile(rf"(?<!\w)({LETTERS}) ({LETTERS})[\"']? <(?=[^\s<>@]{{1,64}}@)")),
]

TRIGGER = re.compile(r"[0-9@]")
#: Dates and times (``moment``) are found too, so that no number takes their digits, but they stay.
ENTITY = re.compile(
    r"""(?P<email>(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8})
    |(?P<secret>(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z_-]{20,}|(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,})(?![0-9A-Za-z])
      |(?<=["'])(?=[A-Za-z+/_-]*[0-9])[0-9A-Za-z+/_-]{24,}={0,2}(?=["']))
    |(?P<moment>(?:(?<![\w.:])|(?<=[0-9]T))(?:(?:19|20)[0-9]{2}(?P<by>[./-])[0-9]{1,2}(?P=by)[0-9]{1,2}|[0-9]{1,2}(?P<to>[./-])[0-9]{1,2}(?P=to)(?:19|20)[0-9]{2}
      |[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}|[0-9]{1,2}(?::[0-9]{2}){1,2}(?:[.,][0-9]{1,9})?)(?![.:/-]?[0-9]))
    |(?P<iban>(?<!\w)[A-Z]{2}[0-9]{2}(?:[ ]?[0-9A-Z]{4}){3,7}(?:[ ]?[0-9A-Z]{1,3})?(?!\w))
    |(?P<ip>(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9]))
    |(?P<phone>(?<![\w+])(?:\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,5}\)?){2,5}|\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4})(?!\w))
    |(?P<ssn>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))
    |(?P<card>(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9]))""",
    re.VERBOSE,
)
NUMBERS = {"phone", "card", "ssn"}  # identified by their digits alone
#: What tells that a number is a card's although its check digit is wrong.
CARD_CUE = re.compile(r"(?i)(?:card|karte|carte|tarjeta|карт\w*|visa|amex)(?:\W{1,3}(?:no|nr|num\w*))?\W{0,3}$")
#: The usual groupings of card numbers.
CARD = re.compile(r"(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -]?)[0-9]{6}\2[0-9]{5}|[0-9]{13,19})(?![.-]?[0-9])")
#: Country codes have one, two or three digits, which the first ones tell.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{1,3})")

#: For each script its letters, and syllables from which names are built: beginnings, middles, endings of male, female and family names.
SCRIPTS = {
    "latin": ("abcdefghijklmnopqrstuvwxyz", "ba be da do fe ga ho ja ka le lo ma mi na ne pa ro sa ta ve".split(), "la le li lo ma mi na ne ni ra re ri ro sa ta ti to va vi".split(), ["n", "r", "rd", "s"], ["na", "lia", "ra", "sa"], ["mann", "ler", "ton", "well"]),
    "cyrillic": ("абвгдежзиклмнопрстуфхцчшэюя", "ба ва га да за ка ла ма на па ра са та фе".split(), "ве ди ко ле ли ма ми на ни ри ро се та ти".split(), ["н", "р", "с", "м"], ["на", "ра", "лия", "са"], ["ко", "ин", "ман", "ский"]),
    "greek": ("αβγδεζηθικλμνξοπρστυφχψω", "βα γα δα κα λα μα να πα ρα σα τα φα".split(), "δη κο λε λι μα μι να νι ρι ρο τα τι".split(), ["νος", "ρης", "λος", "σος"], ["να", "ρα", "λια", "σα"], ["ιδης", "άκης", "ου", "έας"]),
}


def script_of(text: str) -> str:
    """The script of the first letter that is Greek or Cyrillic, else Latin."""
    return next((name for c in text for name, low, high in (("greek", "Ͱ", "Ͽ"), ("cyrillic", "Ѐ", "ӿ")) if low <= c <= high), "latin")


def choices(key: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    """Endless numbers that depend on the key, the entity and the attempt."""
    block = 0
    while True:
        yield from blake2b(f"{block}|{attempt}|{kind}|{value}".encode("utf-8", "replace"), key=key, digest_size=64).digest()
        block += 1


def normal(kind: str, mention: str) -> str:
    """What all spellings of an entity have in common."""
    if kind in NUMBERS:
        country = COUNTRY.match(mention)
        return (country.group() + " " if country else "") + re.sub(r"\D", "", mention[country.end() if country else 0 :])
    if kind == "iban":
        return mention.replace(" ", "")
    return mention.lower() if mention.isupper() or kind == "email" or kind.startswith("name") else mention


def luhn_sum(digits: str) -> int:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def iban_rest(value: str) -> int:
    """1 if the check digits of an account number are right."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def like(text: str, pick: Iterator[int]) -> str:
    """Each digit and letter replaced by another of its kind: hexadecimal stays so, as do case and script."""
    hexadecimal = re.fullmatch(r"[0-9a-fA-F]+", text) is not None
    letters = "abcdef" if hexadecimal else SCRIPTS[script_of(text)][0]
    out = []
    for c in text:
        if c.isdigit():
            out.append(str(next(pick) % 10))
        elif c.isalpha():
            new = letters[next(pick) % len(letters)]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The normalised surrogate of a normalised entity; each ``attempt`` gives another.

    Later attempts give longer ones, so that they do not run out where few have the shape of the entity.
    """
    pick = choices(key, kind, value, attempt)
    wider = attempt // 2
    more = "0" * wider
    if kind.startswith("name"):
        _, starts, middles, *endings = SCRIPTS[script_of(value)]
        ends = endings[0] + endings[1] if kind == "name_given" else endings[["name_m", "name_f", "name_family"].index(kind)]
        inner = "".join(middles[next(pick) % len(middles)] for _ in range(1 + wider))
        return starts[next(pick) % len(starts)] + inner + ends[next(pick) % len(ends)]
    if kind == "email":
        local, _, domain = value.partition("@")
        return f"{like(local + more, pick)}@{like(domain.rpartition('.')[0], pick)}.example"  # a domain that nobody can own
    if kind == "ip":
        ranges = [(0 if len(x) == 1 else 10 ** (len(x) - 1), min(255, 10 ** (len(x) + wider) - 1)) for x in value.split(".")]
        return ".".join(str(low + (next(pick) * 256 + next(pick)) % (high - low + 1)) for low, high in ranges)
    if kind == "phone" and value.startswith("+"):
        country, _, rest = value.partition(" ")
        return f"{country} {like(rest + more, pick)}"
    if kind == "card":
        new = value[0] + like(value[1:] + more, pick)
        return new[:-1] + str((int(new[-1]) - luhn_sum(new)) % 10) if luhn_sum(value) == 0 else new
    if kind == "iban":
        body = like(value[4:] + more, pick)
        return f"{value[:2]}{98 - iban_rest(value[:2] + '00' + body):02d}{body}"
    if kind == "secret":
        prefix = re.match(r"AKIA|gh[a-z]_|sk-|", value).group()
        return prefix + like(value[len(prefix) :] + more, pick)
    return like(value + more, pick)


def dress(kind: str, mention: str, new: str) -> str:
    """The surrogate ``new`` spelled like ``mention``: with its separators or its case."""
    if kind in NUMBERS or kind == "iban":
        signs = iter(new.replace(" ", "").replace("+", ""))
        return "".join(next(signs) if c.isalnum() else c for c in mention) + "".join(signs)
    if mention.isupper():
        return new.upper()
    return new[0].upper() + new[1:] if kind.startswith("name") and mention[0].isupper() else new


def end_of(m: re.Match) -> int:
    """Where the entity that ``m`` found ends: before the next one, if its groups of digits ran on into that.

    What looks like a card number after a space may begin with groups of this
    entity. Of several such places, one with right check digits counts, or else
    the one that leaves the most usual length of a telephone number.
    """
    if m.lastgroup not in ("phone", "card", "iban"):
        return m.end()
    places = []
    for gap in re.finditer(" ", m.group()):
        end = m.start() + gap.start()
        own = ENTITY.fullmatch(m.string, m.start(), end)
        digits = sum(map(str.isdigit, m.group()[: gap.start()]))
        if not own or own.lastgroup != m.lastgroup or digits < 8:
            continue
        other = ENTITY.match(m.string, end + 1)
        if other and other.lastgroup != "card":
            places.append((1, 0, end))
            break
        card = other and CARD.match(m.string, end + 1)
        if card and (m.lastgroup != "iban" or iban_rest(own.group().replace(" ", "")) == 1):
            places.append((2 if luhn_sum(re.sub(r"\D", "", card.group())) == 0 else 0, -abs(digits - 12), end))
    return max(places)[-1] if places else m.end()


def is_personal(m: re.Match, end: int) -> bool:
    """Whether what ``m`` found, up to ``end``, is personal data and not another number of the same shape."""
    if m.lastgroup == "ip":
        return all(int(x) < 256 for x in m.group().split("."))
    if m.lastgroup == "card":
        return luhn_sum(re.sub(r"\D", "", m.string[m.start() : end])) == 0 or CARD_CUE.search(m.string, max(0, m.start() - 30), m.start()) is not None
    return m.lastgroup != "moment"


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Where personal data stands in ``text``: start, end and kind, in order and without overlap."""
    found = []
    if TRIGGER.search(text):
        end = 0
        while m := ENTITY.search(text, end):
            end = end_of(m)
            if is_personal(m, end):
                found.append((m.start(), end, m.lastgroup))
    named = [(TITLES[m[1]], m[2], m[3]) for m in NAME.finditer(text)] if any(mark in text for mark in TITLE_MARKS) else []
    lower = text.lower()
    named += [("given", m[1], m[2]) for marks, cue in NAME_CUES if any(mark in lower for mark in marks) for m in cue.finditer(text)]
    if named:
        words: dict[str, str] = {}
        for gender, *both in sorted(named, key=lambda name: name[0] == "given"):  # a title that tells the gender counts first
            names = [w for w in both if w and w[0].isupper()] if both[0][0].isupper() else []
            if names:
                words.setdefault(names[-1], "name_family")
            if len(names) == 2:
                words.setdefault(names[0], f"name_{gender}")
        words |= {w.upper(): kind for w, kind in words.items()}
        if words:  # every mention in the document, with or without its title
            again = re.compile(rf"(?<!\w)(?:{'|'.join(sorted(map(re.escape, words), key=len, reverse=True))})(?!\w)")
            found = merge(found, [(m.start(), m.end(), words[m.group()]) for m in again.finditer(text)])
    return found


def merge(first: list[tuple[int, int, str]], second: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Both lists, each without overlaps, in order; where two spans overlap, the longer one stays."""
    out: list[tuple[int, int, str]] = []
    for span in sorted(first + second):
        if not out or span[0] >= out[-1][1]:
            out.append(span)
        elif span[1] - span[0] > out[-1][1] - out[-1][0]:
            out[-1] = span
    return out


def assign(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value``, ``attempt`` and ``surrogate`` of distinct entities, no surrogate being used twice or real.

    Of entities with the same surrogate, the smallest keeps it. The others,
    and those whose surrogate is itself an entity of the corpus, try again.
    Given and family names share one space, so no two people get one name.
    """
    space = F.when(F.col("kind").startswith("name"), "name").otherwise(F.col("kind")).alias("space")

    @F.pandas_udf("string")
    def derive(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, k, v, a) for k, v, a in zip(kind, value, attempt)], dtype=object)

    named = materialise(entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", derive("kind", "value", "attempt")), "surrogates")
    while True:
        uses = named.select(space, F.col("surrogate").alias("name"), F.col("value").alias("owner"))
        real = named.select(space, F.col("value").alias("name"), F.lit(None).cast("string").alias("owner"))
        claims = uses.unionByName(real).groupBy("space", "name").agg(F.max(F.isnull("owner")).alias("real"), F.min("owner").alias("first"), F.count("owner").alias("owners"))
        clashes = claims.where("owners > 1 or (owners = 1 and real)").withColumnRenamed("name", "surrogate")
        losers = materialise(named.withColumn("space", space).join(clashes, ["space", "surrogate"]).where("real or value != first").select("kind", "value", "attempt"), "clashes")
        if losers.isEmpty():
            return named
        retried = losers.withColumn("attempt", F.col("attempt") + 1).withColumn("surrogate", derive("kind", "value", "attempt"))
        named = materialise(named.join(losers, ["kind", "value"], "left_anti").unionByName(retried), "surrogates")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, plus ``n_replaced``, the number of mentions replaced.

    All rows and other columns stay as they are (an existing ``n_replaced`` is
    overwritten). Null and empty texts, and texts without personal data, are
    unchanged. Equal entities get equal surrogates and different ones different,
    over all rows of ``docs``; another ``key`` gives other surrogates.
    """
    secret = blake2b(key.encode()).digest()

    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def entities(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": v} for k, v in sorted({(k, normal(k, t[a:b])) for a, b, k in find_entities(t)})] if t else [] for t in texts])

    @F.pandas_udf("struct<text:string,n:long>")
    def replaced(texts: pd.Series, exceptions: pd.Series) -> pd.DataFrame:
        out = []
        for text, others in zip(texts, exceptions):
            spans = find_entities(text) if text else []
            if spans:
                known = {(x["kind"], x["value"]): x["surrogate"] for x in (others if others is not None else ())}
                parts, last = [], 0
                for a, b, kind in spans:
                    value = normal(kind, text[a:b])
                    parts += [text[last:a], dress(kind, text[a:b], known.get((kind, value)) or surrogate(secret, kind, value, 0))]
                    last = b
                text = "".join([*parts, text[last:]])
            out.append((text, len(spans)))
        return pd.DataFrame(out, columns=["text", "n"])

    found = docs.select(F.xxhash64("text").alias("text_key"), F.explode(entities("text")).alias("entity"))
    mentions = materialise(found.select("text_key", "entity.*").distinct(), "mentions")
    named = assign(mentions.select("kind", "value").distinct(), secret)
    again = mentions.join(named.where("attempt > 0"), ["kind", "value"])
    exceptions = materialise(again.groupBy("text_key").agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("exceptions")), "exceptions")
    whole = docs.select(F.struct("*").alias("_row"), F.xxhash64("text").alias("text_key")).join(exceptions, "text_key", "left")
    done = whole.withColumn("_new", replaced("_row.text", "exceptions"))
    return done.select(*[F.col("_new.text").alias(c) if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns if c != "n_replaced"], F.col("_new.n").alias("n_replaced"))
