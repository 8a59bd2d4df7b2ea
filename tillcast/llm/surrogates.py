"""Personal data replaced by surrogates of the same kind.

E-mail and IP addresses, phone and card numbers, access keys and names after a title are found
in the text. What an entity refers to is told from its normal form: the digits of a number, an
address in small letters, the given and the family name of a person. Each gets one surrogate, drawn
with a secret key, so all its spellings are replaced alike. Names that a document has after a title
are replaced in the rest of that document too. Surrogates keep the form: digits stay digits, letters
stay letters of the same script and case, a card number stays valid, and a given name suits the title.
A surrogate that equals another one, or an entity of the corpus, is drawn again.
"""

from __future__ import annotations

import hmac
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import free_names, kept_step

#: What counts as an entity, for Java's regular expressions: e-mail addresses, IPv4 addresses,
#: phone numbers with a country code, card numbers, phone numbers without one (area in brackets,
#: three groups, seven digits, or a leading 0), access keys, names after a title.
ENTITY = "|".join([
    r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]+)+",
    r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]?\d)",
    r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\d)",
    r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    r"(?<![\w+])\(0?\d{2,4}\)[ -]?\d{3,4}(?:[ -]?\d{2,4}){1,2}(?!\d)",
    r"(?<![\w.,+/-])(?:\d{3}([-. ])\d{3}\1\d{4}|\d{3}-\d{4}|0\d(?:[ .]\d{2}){4}|0\d{2,4}[ /-]\d{5,8}"
    r"|0\d{2,4}[ /-]\d{3,4}[ -]\d{3,4})(?![\d-])",
    r"(?<![A-Z0-9])AKIA[A-Z0-9]{16}(?![A-Z0-9])",
    r"(?<!\p{L})(?:Mrs?|Ms|Herr|Frau|Mme|Señora?|Г-н|Г-жа)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?"])

#: Every entity holds a digit, an @ or one of these; most texts hold none and are not searched.
SIGNS = ("AKIA", "Mr", "Ms", "Herr", "Frau", "Mme", "Señor", "Г-")

#: Titles of women, and given names by script and gender.
FEMALE = ("Mrs", "Ms", "Frau", "Mme", "Señora", "Г-жа")
NAMES = {("latin", True): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"],
         ("latin", False): ["Adam", "David", "Felix", "Jonas", "Martin", "Oscar", "Paul", "Simon"],
         ("cyrillic", True): ["Анна", "Вера", "Елена", "Мария", "Нина", "Ольга"],
         ("cyrillic", False): ["Антон", "Борис", "Иван", "Максим", "Олег", "Павел"]}
#: Numbers with fewer digits are phone numbers.
CARD_DIGITS = 13
#: First and last letters, by script, that surrogates are drawn from.
ALPHABETS = [("a", "z"), ("A", "Z"), ("а", "я"), ("А", "Я"), ("α", "ω"), ("Α", "Ω")]


@lru_cache(maxsize=1 << 12)
def _letters_near(block: int, kind: str) -> str:
    """The letters of one kind, such as small ones, among the 128 characters of a block."""
    return "".join(c for c in map(chr, range(block << 7, block + 1 << 7)) if unicodedata.category(c) == kind)


def _luhn_digit(digits: str) -> str:
    total = sum(sum(divmod(int(d) * (2 if k % 2 == 0 else 1), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate(entity: str, key: bytes, attempt: int) -> str:
    """A replacement of the same kind and form, always the same for one key and attempt. Each
    further attempt adds a character to addresses, names and phone numbers, so that one is free."""
    draws = iter(int.from_bytes(hmac.digest(key, f"{attempt}/{k}/{entity}".encode(), "sha256"))
                 for k in range(1 << 30))
    pool = [0]

    def draw(n: int) -> int:
        if pool[0] < 1 << 64:
            pool[0] = next(draws)
        pool[0], out = divmod(pool[0], n)
        return out

    def like(c: str) -> str:
        if c.isdigit():
            return str(draw(10))
        for low, high in ALPHABETS:
            if low <= c <= high:
                return chr(ord(low) + draw(ord(high) - ord(low) + 1)).replace("΢", "Σ")
        if c.isalpha():
            near = _letters_near(ord(c) >> 7, unicodedata.category(c))
            return near[draw(len(near))]
        return c

    title, _, given = entity.partition(" ")
    if given:
        script = "cyrillic" if "а" <= given[0].lower() <= "я" else "latin"
        known = NAMES[script, title in FEMALE]
        name = known[draw(len(known))]
        # Few given names are known; further ones are joined with a drawn name.
        return f"{name}-{''.join(map(like, given + given[-1] * attempt))}" if attempt else name
    if "@" in entity:
        local, _, domain = entity.partition("@")
        host, dot, top = domain.partition(".")
        return "".join(map(like, local + "a" * attempt)) + "@" + "".join(map(like, host)) + dot + top
    if entity.count(".") == 3:
        return ".".join(str(1 + draw(254 if attempt < 3 else 999)) for _ in range(4))
    if entity[0] == "+":
        code = 2 if entity[1] in "17" else 3
        return entity[:code] + "".join(map(like, entity[code:] + "0" * attempt))
    if entity.startswith("AKIA"):
        return "AKIA" + "".join(map(like, entity[4:]))
    if not entity.isdigit():
        return "".join(map(like, entity + entity[-1] * attempt))
    if len(entity) < CARD_DIGITS:
        code = 1 if entity[0] == "0" else 0
        return entity[:code] + "".join(map(like, entity[code:] + "0" * attempt))
    out = entity[0] + "".join(map(like, entity[1:-1]))
    return out + _luhn_digit(out)


def referents(entity: str) -> list[str]:
    """The normal forms of what an entity refers to: one, or a given name with ``Mrs`` or ``Mr``
    before it and a family name."""
    if "@" in entity:
        return [entity.lower()]
    if entity.startswith("AKIA") or entity.count(".") == 3 and entity.replace(".", "").isdigit():
        return [entity]
    if any(c.isdigit() for c in entity):
        return ["+" * (entity[0] == "+") + "".join(filter(str.isdigit, entity))]
    title, *given, family = entity.split(" ")
    return [f"{'Mrs' if title.rstrip('.') in FEMALE else 'Mr'} {g}" for g in given] + [family]


def _in_form(entity: str, number: str) -> str:
    """The digits of ``number`` set as those of ``entity`` are."""
    digits = iter(number.lstrip("+"))
    return "".join(next(digits) if c.isdigit() else c for c in entity) + "".join(digits)


def replaced_text(pieces: list[str], found: list[str], known: dict[str, str]) -> tuple[str, int]:
    """The text of ``pieces`` with the entities ``found`` between them, all replaced, and the number
    of replacements. ``known`` has the surrogates of the document's referents."""
    names: dict[str, str] = {}
    for entity in found:
        if " " in entity and not any(map(str.isdigit, entity)):
            for referent in referents(entity):
                names.setdefault(referent.rpartition(" ")[2], known[referent])
    mention = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, names))})(?!\w)") if names else None
    out, n = [], len(found)
    for k, piece in enumerate(pieces):
        if mention:
            piece, more = mention.subn(lambda m: names[m[0]], piece)
            n += more
        out.append(piece)
        if k < len(found):
            entity = found[k]
            to = [known[r] for r in referents(entity)]
            if referents(entity)[0].lstrip("+").isdigit():
                out.append(_in_form(entity, to[0]))
            elif referents(entity)[0] in (entity, entity.lower()):
                out.append(to[0])
            else:
                out.append(" ".join([entity.partition(" ")[0], *to]))
    return "".join(out), n


def draw_surrogates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """``entity, surrogate`` for a table of different entities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = b.column("entity").to_pylist()
            yield pa.RecordBatch.from_pydict({
                "entity": pa.array(found, pa.string()),
                "surrogate": pa.array([surrogate(e, key, attempt) for e in found], pa.string())})

    return entities.select("entity").mapInArrow(run, "entity string, surrogate string")


def distinct_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``entity, surrogate`` such that no two entities share a surrogate and none equals an
    entity. Those that do are drawn again until none is left."""
    entities = kept_step(entities, "entities")
    done, open_, attempt = None, entities, 0
    while True:
        drawn = kept_step(draw_surrogates(open_, key, attempt), "surrogates")
        # Of entities with one surrogate, the first keeps it, unless it is taken already.
        best = (drawn.groupBy("surrogate").agg(F.min("entity").alias("entity"))
                .join(entities.select(F.col("entity").alias("surrogate")), "surrogate", "left_anti"))
        if done is not None:
            best = best.join(done, "surrogate", "left_anti")
        best = best.select("entity", "surrogate")
        done = kept_step(best if done is None else done.union(best), "surrogates")
        open_ = kept_step(open_.join(done, "entity", "left_anti"), "open-entities")
        if not open_.count():
            return done
        attempt += 1


def replace_personal_data(docs: DataFrame, key: bytes, replaced: str = "n_replaced",
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text``, and their number in a new column ``replaced``.

    All other columns stay. NULL and empty texts stay as they are. Only documents with an entity
    are moved to meet their surrogates.
    """
    found, known, same = free_names(docs, "entities_found", "entities_known", "entities_of")
    may_hold = reduce(Column.__or__, [F.contains(F.col(text), F.lit(s)) for s in SIGNS],
                      F.col(text).rlike("[0-9@]"))
    marked = docs.withColumn(found, F.coalesce(
        F.when(may_hold, F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0))),
        F.array().cast("array<string>")))
    clean, private = marked.where(F.size(found) == 0), marked.where(F.size(found) > 0)
    entities = private.select(F.col(doc_id).alias(same), F.explode(F.array_distinct(found)).alias("entity"))
    normal = F.udf(referents, "array<string>", useArrow=False)
    pairs = kept_step(entities.select(same, F.explode(normal("entity")).alias("entity")), "document-entities")
    names = distinct_surrogates(pairs.select("entity").distinct(), key)
    maps = (pairs.distinct().join(names, "entity").groupBy(same)
            .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias(known)))
    replace = F.udf(replaced_text, "text string, n int", useArrow=False)
    changed = (private.join(maps, private[doc_id].eqNullSafe(maps[same]))
               .withColumn(known, replace(F.split(text, ENTITY, -1), found, known)))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    new = [F.col(known)["text"].alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    return clean.select(*columns, F.lit(0).alias(replaced)).union(
        changed.select(*new, F.col(known)["n"].alias(replaced)))
