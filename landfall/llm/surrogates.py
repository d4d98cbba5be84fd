"""Surrogates for personal data and secrets: realistic replacements of the same type and format.

A replacement follows from a secret key and the entity alone, so an entity reads the same in every
document and the texts stay coherent, while nobody without the key can tell the original. Separators,
letter case, script and a name's last letter, which often marks gender, are kept. Before texts are
rewritten, all entities are checked together: no two get the same surrogate, and none gets
another's real value.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import shared_dir

#: A name's word of two letters or more, as Smith, O'Brien and Smith-Jones.
WORD = r"\p{Lu}(?:\p{L}++|[\x27’]\p{Lu}\p{L}++)(?:[\x27’-]\p{Lu}\p{L}++)*+"
#: Phones without a country code: 555-123-4567, 1 555 123 4567, 020 7946 0958, 030/1234567.
PLAIN_PHONE = r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,5}"
#: Pattern of each type, in order of precedence where several match. Each starts at a boundary, so
#: that long texts without spaces are read once.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![\w+/-])(?=[\w+/-]{8})(?<=(?i:password|passwd|secret|token|api_key|apikey) ?[=:] ?[\x22']?)[\w+/-]{8,}+"
              r"|(?<!\w)AKIA[0-9A-Z]{16}(?!\w)|(?<!\w)[0-9a-fA-F]{32,128}+(?!\w)",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    "phone": r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)"
             rf"|(?<!\w)(?<!\d[ .-])(?:{PLAIN_PHONE})(?![ .-]?\d|\w)",
    "card": r"(?<!\w)(?:\d{13,19}+|\d{4}(?:[ -]\d{4}){3})(?!\w)",
    "number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": r"(?<!\w)(?=\p{Lu})(?<=(?<!\w)(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Señor|Señora|Г-н|Г-жа)\.? )"
            rf"(?:\p{{Lu}}\.? )*+{WORD}(?: (?:\p{{Lu}}\.? )*+{WORD})*+",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
#: Texts without these hold no entity.
HINT = r"[0-9@]|(?i:password|passwd|secret|token|api_?key) ?[=:]|(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Señora?|Г-н|Г-жа)\.? "
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω")

#: Choices of an entity's own length; each further one is a character longer than the one before.
SAME_LENGTH = 4
#: Documents with surrogates of a second choice are sent to all tasks up to this number.
MOST_BROADCAST = 100_000
OWN = ("_found", "_choices", "_doc")


def kind_of(entity: Column) -> Column:
    kind = F.lit("secret")
    for name in ("name", "number", "card", "phone", "address", "email"):
        # What surrounds an entity is gone here, so only its own form is compared.
        form = {"name": f"^{WORD}$", "number": r"^\d{3}-\d{2}-\d{4}$", "card": r"^\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}$",
                "phone": rf"^\+|^\(|^(?:{PLAIN_PHONE})$", "address": r"^\d{1,3}(?:\.\d{1,3}){3}$", "email": "@"}[name]
        kind = F.when(F.rlike(entity, F.lit(form)), name).otherwise(kind)
    return kind


def parts(entity: Column) -> Column:
    """A full name's words, each an entity of its own, so that Mr John Smith and Mr Smith agree; others whole."""
    return F.when(F.rlike(entity, F.lit(r"^\p{Lu}.* ")), F.split(entity, " ")).otherwise(F.array(entity))


def is_initial(entity: Column) -> Column:
    """Whether a name's word is a single letter, which stays."""
    return F.rlike(entity, F.lit(r"^\p{Lu}\.?$"))


def identity(entity: Column, kind: Column) -> Column:
    """The same for all spellings of an entity: letters in lower case, numbers without separators."""
    # Two letters have lower-case forms that depend on their place or take two characters.
    return (F.when(kind.isin("phone", "card", "number"), F.regexp_replace(entity, r"[^0-9]", ""))
            .otherwise(F.translate(F.lower(entity), "ς\u0307", "σ")))


def number_at(digest: Column, at: Column) -> Column:
    """A number below 256 for each place of a text."""
    return F.conv(F.substring(digest, 2 * (at % 64) + 1, F.lit(2)), 16, 10).cast("int")


def filled(entity: Column, kind: Column, digest: Column) -> Column:
    """The entity with each digit and letter replaced by one of its kind; the rest stays."""
    hexadecimal, keep_last = (kind == "secret") & F.rlike(entity, F.lit("^[0-9a-fA-F]+$")), kind == "name"
    body = F.when(keep_last, F.substring(entity, F.lit(1), F.char_length(entity) - 1)).otherwise(entity)
    # Each letter or digit with the separators after it; their places in the digest don't count separators.
    parts = F.regexp_extract_all(body, F.lit(r"[\p{L}\p{N}][^\p{L}\p{N}]*+"), F.lit(0))

    def character(c: Column, value: Column, hexadecimal: Column) -> Column:
        small = F.lower(c)
        out = F.when(c.between("0", "9"), (value % 9 + 1).cast("string"))
        for letters in ALPHABETS:
            size = F.when(hexadecimal, 6).otherwise(len(letters))
            new = F.substring(F.lit(letters), value % size + 1, F.lit(1))
            out = out.when(F.instr(F.lit(letters), small) > 0, F.when(c == small, new).otherwise(F.upper(new)))
        return out.when(F.rlike(small, F.lit(r"\p{L}")), F.substring(F.lit(ALPHABETS[0]), value % 26 + 1, F.lit(1))).otherwise(c)

    def all_parts(known: Column) -> Column:
        return F.array_join(F.transform(parts, lambda part, n: F.concat(
            character(F.left(part, F.lit(1)), number_at(known["digest"], n), known["hexadecimal"]),
            F.substring(part, F.lit(2), F.char_length(part)))), "")

    # What holds for the whole entity is worked out once, as the element of an array, not for each character.
    known = F.array(F.struct(digest.alias("digest"), hexadecimal.alias("hexadecimal")))
    return F.concat(F.regexp_extract(body, r"^[^\p{L}\p{N}]*+", 0), F.element_at(F.transform(known, all_parts), 1),
                    F.when(keep_last, F.right(entity, F.lit(1))).otherwise(""))


def surrogate(entity: Column, kind: Column, key: str, choice: Column) -> Column:
    """The entity's replacement of the given choice; choices count from 0.

    That of the entity's identity is the identity of that of the entity. Short entities have few
    surrogates of their length, so late choices are longer; addresses have enough.
    """
    def digest_of(value: Column) -> Column:
        return F.sha2(F.concat(F.lit(key), value, F.lit("#"), choice.cast("string")), 512)

    digest = digest_of(identity(entity, kind))
    more = F.greatest(choice - (SAME_LENGTH - 1), F.lit(0))
    added = F.repeat(F.when(kind.isin("phone", "card", "number"), "1").when(kind == "name", identity(F.left(entity, F.lit(1)), kind))
                     .otherwise("a"), more)
    # A name's last letter stays the last.
    longer = F.when(kind == "name", F.concat(F.substring(entity, F.lit(1), F.char_length(entity) - 1), added, F.right(entity, F.lit(1)))
                    ).otherwise(F.concat(entity, added))
    local, domain = F.substring_index(entity, "@", 1), F.lower(F.substring_index(entity, "@", -1))
    # People of one domain still share one; it belongs to the names reserved for examples.
    provider = F.translate(F.substring(F.sha2(F.concat(F.lit(key), domain), 256), 1, 10), "0123456789", "ghijklmnop")
    octets = [number_at(digest, F.lit(i)).cast("string") for i in range(1, 4)]
    return (F.when(kind == "email", F.concat(filled(F.concat(local, added), kind, digest), F.lit("@"), provider, F.lit(".example.com")))
            .when(kind == "address", F.concat_ws(".", (number_at(digest, F.lit(0)) % 223 + 1).cast("string"), *octets))
            .otherwise(filled(longer, kind, digest)))


def choices(entities: DataFrame, key: str) -> DataFrame:
    """Entities (kind, id) whose first choice of surrogate is taken, with the choice that is free.

    Each round gives a surrogate to the smallest entity that wants it, unless it is itself an
    entity of the corpus; the others go on to their next choice, until none is left.
    """
    def wanting(ids: DataFrame, choice: int) -> DataFrame:
        kind = F.col("kind")
        return ids.select("kind", "id", F.lit(choice).alias("choice"),
                          identity(surrogate(F.col("id"), kind, key, F.lit(choice)), kind).alias("wanted"))

    real = entities.select(F.col("id").alias("wanted")).distinct()
    open_ids, given, settled = entities, None, None
    for choice in itertools.count():
        asked = wanting(open_ids, choice).join(real.withColumn("taken", F.lit(True)), "wanted", "left")
        if given is not None:
            asked = asked.join(given.withColumn("given", F.lit(True)), "wanted", "left")
        else:
            asked = asked.withColumn("given", F.lit(None).cast("boolean"))
        turn = F.row_number().over(Window.partitionBy("wanted").orderBy("id", "kind"))
        asked = asked.withColumn("free", F.col("taken").isNull() & F.col("given").isNull() & (turn == 1)).checkpoint()
        if choice:
            now = asked.where("free").select("kind", "id", "choice")
            settled = now if settled is None else settled.union(now)
        open_ids = asked.where("NOT free").select("kind", "id")
        if open_ids.isEmpty():
            break
        used = asked.where("free").select("wanted")
        given = used if given is None else given.union(used)
    return settled if settled is not None else asked.where("false").select("kind", "id", "choice")


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the entities in text replaced, and n_replaced, their number.

    ``docs`` has doc_id and text. A null text stays null; texts without entities stay as they are.
    Rows that are equal stay equal. An existing column n_replaced is replaced.
    """
    shared_dir(docs.sparkSession)
    text = F.col("text")
    none = F.array().cast("array<string>")
    docs = docs.drop("n_replaced", *OWN).withColumn("_found", F.coalesce(F.when(
        F.rlike(text, F.lit(HINT)), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))), none))
    mentions = docs.where(F.size("_found") > 0).select("doc_id", F.explode(F.flatten(F.transform("_found", parts))).alias("entity")).where(
        ~is_initial(F.col("entity"))).select("doc_id", "entity", kind_of(F.col("entity")).alias("kind")).select(
        "doc_id", "kind", identity(F.col("entity"), F.col("kind")).alias("id"))
    later = choices(mentions.select("kind", "id").distinct(), key)
    hits = (mentions.join(later, ["kind", "id"]).distinct().groupBy(F.col("doc_id").alias("_doc"))
            .agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws(":", "kind", "id"), "choice"))).alias("_choices")).checkpoint())
    # Second choices are rare; should they be many, Spark joins them by document.
    hits = F.broadcast(hits) if hits.count() <= MOST_BROADCAST else hits
    chosen = docs.join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")

    def with_kind(entity: Column) -> Column:
        return F.struct(entity.alias("text"), kind_of(entity).alias("kind"))

    def part_replaced(part: Column) -> Column:
        entity, kind = part["text"], part["kind"]
        choice = F.coalesce(F.try_element_at("_choices", F.concat_ws(":", kind, identity(entity, kind))), F.lit(0))
        return F.when(is_initial(entity), entity).otherwise(surrogate(entity, kind, key, choice))

    def replaced(before: Column, entity: Column) -> Column:
        done = F.transform(F.transform(parts(entity), with_kind), part_replaced)
        return F.concat(before, F.coalesce(F.array_join(done, " "), F.lit("")))

    rewritten = F.array_join(F.zip_with(F.split(text, ANY), "_found", replaced), "")
    return (chosen.withColumn("text", F.when(F.size("_found") > 0, rewritten).otherwise(text))
            .withColumn("n_replaced", F.size("_found")).drop(*OWN))
