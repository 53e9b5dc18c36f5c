"""Personal data replaced by surrogates of the same type and format.

Detected e-mail addresses, phone, card and account numbers, IP addresses, secrets and names
get replacements made from a keyed hash, so that the same person or account has the same
surrogate in every document, and two never share one. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertape.llm.tables import read_table, stored

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Forms of address that announce a name, in several languages.
TITLES = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа)\.?"
NAME = r"\p{Lu}\p{Ll}{1,20}"
#: Countries whose account numbers (IBAN) are whole groups of four. What follows them is no part of the number.
WHOLE_GROUPS = "AD|AL|AT|AZ|BA|BE|BY|CY|CZ|DO|EE|ES|GT|HU|KZ|LB|LC|LT|LU|MD|NI|PK|PL|RO|SA|SE|SK|TN|VG|XK"
GROUP = "(?: ?[A-Z0-9]{4})"
IBAN = (rf"(?:(?:{WHOLE_GROUPS})[0-9]{{2}}{GROUP}{{3,7}}|NO[0-9]{{2}}{GROUP}{{2}} ?[0-9]{{3}}"
        rf"|[A-Z]{{2}}[0-9]{{2}}{GROUP}{{3,7}}(?: ?[A-Z0-9]{{1,3}})?)")
PATTERNS = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]+(?:\.[\p{L}0-9-]+)+",
    "secret": r"\b[0-9a-fA-F]{32,}\b|\b(?:AKIA|ghp_|sk-)[0-9A-Za-z]{16,}\b",
    "ip": rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?[0-9])",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3}[ .-]?[0-9]{3,4}\b|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}\b"
             r"|\b[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}\b",
    "number": r"\b[0-9]{4}(?:[ -]?[0-9]{4}){3}\b|\b[0-9]{9,19}\b|\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b" rf"|\b{IBAN}\b",
    "name": rf"\b{NAME}\b(?:(?<=\b{TITLES} {NAME})|(?<=\b{TITLES} {NAME} {NAME}))",
}
FOUND = f"({'|'.join(PATTERNS.values())})"
#: Every text with an entity has this; most texts don't, and are passed over quickly.
HINT = rf"[0-9@]|\b{TITLES} \p{{Lu}}|[0-9a-fA-F]{{32}}|AKIA|ghp_|sk-"

#: Given names by script and gender. A found name on a list is replaced by one from the same list.
GIVEN = {
    "latin_m": ["James", "John", "Robert", "Michael", "David", "Thomas", "Peter", "Hans", "Pierre", "Carlos"],
    "latin_f": ["Mary", "Linda", "Susan", "Karen", "Laura", "Julia", "Sophie", "Claire", "Carmen", "Lucia"],
    "cyrillic_m": ["Иван", "Пётр", "Сергей", "Николай", "Андрей", "Дмитрий", "Олег", "Павел"],
    "cyrillic_f": ["Анна", "Мария", "Ольга", "Елена", "Наталья", "Ирина", "Татьяна", "Светлана"],
}


def kind_of(entity: Column) -> Column:
    digits = F.length(F.regexp_replace(entity, r"[^0-9]", ""))
    return (F.when(entity.contains("@"), "email").when(entity.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), "ip")
            .when(entity.rlike(r"^([0-9a-fA-F]{32,}|(AKIA|ghp_|sk-).*)$"), "secret")
            .when(digits > 0, "number").otherwise("name"))


def canonical(entity: Column) -> Column:
    """What all spellings of an entity share: a number's digits and letters, else the lower-case text."""
    return F.when(kind_of(entity) == "number", F.regexp_replace(F.upper(entity), r"[^0-9A-Z]", "")).otherwise(F.lower(entity))


def found_in(text: Column) -> Column:
    """The entities of a text in order; none in a NULL text."""
    none = F.array().cast("array<string>")
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(FOUND), 1)).otherwise(none)


def seeded(entity: Column, attempt: Column, key: str) -> Column:
    """An entity with its kind and the keyed random bytes, in hexadecimal, that make its surrogate."""
    seed = lambda part: F.sha2(F.concat_ws("\x1f", F.lit(key), kind_of(entity), canonical(entity), attempt.cast("string"), F.lit(part)), 256)
    return F.struct(entity.alias("entity"), kind_of(entity).alias("kind"), canonical(entity).alias("base"), attempt.alias("attempt"),
                    F.concat(seed("a"), seed("b")).alias("stream"))


def surrogate(seeded_entity: Column) -> Column:
    """The replacement of an entity; a further attempt gives another one.

    Short entities have few surrogates of their length, which may all be taken. So further attempts
    put an e-mail address under a subdomain that grows, and every fourth one makes a name or number longer.
    """
    entity, kind, base, attempt, stream = (seeded_entity[c] for c in ("entity", "kind", "base", "attempt", "stream"))
    byte = lambda i: F.conv(F.substring(stream, 2 * F.pmod(i, F.lit(64)) + 1, F.lit(2)), 16, 10).cast("int")
    letter = lambda first, n, i: F.chr(F.lit(ord(first)) + byte(i) % n)

    def same_class(char: Column, place: Column, letters: int) -> Column:
        """A digit for a digit, and a letter of the same case and script for a letter."""
        wide = lambda first, n: F.element_at(F.split(F.lit("".join(map(chr, range(ord(first), ord(first) + n)))), ""), byte(place) % n + 1)
        return (F.when(char.rlike(r"[0-9]"), (byte(place) % 10).cast("string"))
                .when(char.rlike(r"\p{IsCyrillic}"), F.when(char.rlike(r"\p{Lu}"), wide("А", 32)).otherwise(wide("а", 32)))
                .when(char.rlike(r"\p{Lu}"), letter("A", letters, place))
                .when(char.rlike(r"\p{L}"), letter("a", letters, place)).otherwise(char))

    def filled(text: Column, letters: int = 26) -> Column:
        """Text with its letters and digits replaced; separators stay and do not count."""
        before = lambda i: F.length(F.regexp_replace(F.substring(text, F.lit(1), i), r"[^\p{L}0-9]", ""))
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: same_class(c, before(i), letters)), "")

    given = F.lit(None).cast("string")
    for names in GIVEN.values():
        pick = lambda i, names=names: F.element_at(F.array(*map(F.lit, names)), byte(F.lit(i)) % len(names) + 1)
        # Further attempts join two names, as the list may be used up.
        given = F.when(base.isin([n.lower() for n in names]), F.when(attempt == 0, pick(0)).otherwise(F.concat(pick(0), F.lit("-"), pick(1)))).otherwise(given)
    domain = F.element_at(F.array(*map(F.lit, ["example.com", "example.net", "example.org"])), byte(F.lit(63)) % 3 + 1)
    octets = F.concat_ws(".", (byte(F.lit(0)) % 223 + 1).cast("string"), *[byte(F.lit(i)).cast("string") for i in (1, 2, 3)])
    country = F.regexp_extract(entity, r"^(\+[0-9]{1,3}[ .(-]+)", 1)
    subdomain = F.when(attempt > 0, F.concat(F.substring(stream, F.lit(65), 4 * attempt), F.lit("."))).otherwise("")
    email = F.concat(filled(F.substring_index(entity, "@", 1)), F.lit("@"), subdomain, domain)
    longer = F.concat(entity, F.repeat(F.substring(entity, -1, 1), F.floor(attempt / 4).cast("int")))
    return (F.when(kind == "email", F.when(F.upper(entity) == entity, F.upper(email)).otherwise(email))
            .when(kind == "ip", octets).when(kind == "secret", filled(entity, letters=6))
            .when(kind == "number", F.concat(country, filled(F.substring(longer, F.length(country) + 1, F.length(longer)))))
            .otherwise(F.coalesce(given, filled(longer))))


def repeated_attempts(entities: DataFrame, key: str) -> DataFrame:
    """base, attempt: the entities whose first surrogate clashes, and the attempt that doesn't.

    A surrogate clashes when a smaller entity has it too or when it is itself found in the texts.
    """
    tried = entities.groupBy("base").agg(F.min("entity").alias("entity")).withColumn("attempt", F.lit(0))
    while True:
        seeds = stored(tried.withColumn("seeded", seeded(F.col("entity"), F.col("attempt"), key)), "seeds")
        tried = stored(seeds.withColumn("new", surrogate(F.col("seeded"))).withColumn("new", canonical(F.col("new"))).drop("seeded"), "surrogates")
        turn = F.row_number().over(Window.partitionBy("new").orderBy("attempt", "base"))
        real = tried.select(F.col("base").alias("_real"))
        checked = tried.withColumn("turn", turn).join(real, F.col("new") == F.col("_real"), "left")
        clash = (F.col("turn") > 1) | F.col("_real").isNotNull()
        checked = stored(checked.select("base", "entity", (F.col("attempt") + clash.cast("int")).alias("attempt"), clash.alias("clash")), "checked")
        if checked.filter("clash").isEmpty():
            return checked.filter("attempt > 0").select("base", "attempt")
        tried = checked.drop("clash")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """docs with surrogates in their texts, and the column n_replaced added.

    The same key gives the same surrogates, so it must be kept secret. A text without personal
    data is left as it is, to the byte; so are NULL and empty texts. Repeated rows get equal
    results. Other columns keep their values; one that is called n_replaced is replaced.

    Surrogates are computed from the entity itself. Only the few that clash need a look-up, so
    a much-repeated address is never a hot key of the texts.
    """
    docs = docs.drop("n_replaced")
    text_key = [F.xxhash64("text").alias("_key"), F.xxhash64(F.lit(1), "text").alias("_key2")]
    found = docs.select("text", found_in(F.col("text")).alias("found")).filter(F.size("found") > 0)
    found = stored(found.select(*text_key, F.array_distinct("found").alias("found")).dropDuplicates(["_key", "_key2"])
                   .select("_key", "_key2", F.explode("found").alias("entity")).withColumn("base", canonical(F.col("entity"))), "entities")
    # Stored, so that Spark knows its size: it is broadcast if small, and otherwise the join can be split at a text with very many copies.
    again = stored(found.join(repeated_attempts(found, key), "base").groupBy("_key", "_key2").agg(
        F.map_from_entries(F.collect_set(F.struct("base", "attempt"))).alias("_attempts")), "attempts")

    marked = docs.withColumn("_found", found_in(F.col("text")))
    keys = again.select(F.col("_key").alias("_k"), F.col("_key2").alias("_k2"), "_attempts")
    marked = marked.join(keys, (F.xxhash64("text") == F.col("_k")) & (F.xxhash64(F.lit(1), "text") == F.col("_k2")), "left")
    attempt = lambda e: F.coalesce(F.element_at("_attempts", canonical(e)), F.lit(0))
    new = F.transform(F.transform("_found", lambda e: seeded(e, attempt(e), key)), surrogate)
    parts = F.zip_with(F.split("text", FOUND, -1), new, lambda part, e: F.concat(part, F.coalesce(e, F.lit(""))))
    text = F.when(F.size("_found") > 0, F.array_join(parts, "")).otherwise(F.col("text"))
    return marked.withColumn("text", text).withColumn("n_replaced", F.greatest(F.size("_found"), F.lit(0)).cast("long")).drop("_found", "_k", "_k2", "_attempts")


def document_surrogates(spark: SparkSession, data_dir: str, key: str = "tickertape") -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), key).select("doc_id", "text", "n_replaced")
