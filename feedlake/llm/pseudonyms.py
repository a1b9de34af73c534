"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates are permuted within their format by a keyed Feistel network, so that
equal values keep equal pseudonyms in all documents and different values stay different.
Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.storage import read

#: Key of the permutation; a deployment passes its own secret one.
KEY = "feedlake"

#: What is replaced, by kind; of kinds that match at one place, the first counts.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){1,8}",
    "secret": r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,128}(?![0-9A-Za-z])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "long address": r"(?<![0-9A-Za-z:.])(?=[a-fA-F:]*\d)(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|[0-9a-fA-F]{3,4}(?::[0-9a-fA-F]{1,4}){0,6}::(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,5})?)(?![0-9A-Za-z:])",
    "bank account": r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?=(?: ?[0-9A-Z]){11}) ?[0-9A-Z]{4}(?: ?(?=[A-Z]{0,3}\d)[0-9A-Z]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "date": r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![\d/-])",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}[ .-]?\d{4}(?![ .-]?\d)"
    r"|\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    # Freely grouped, but not on into an address, date or card number that follows.
    r"|\+\d(?:(?! (?:(?:\d{1,3}\.){3}\d|\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}|\d{13}|(?:\d{4}[ -]){3}\d))[ .()/-]{0,2}\d){7,14}(?!\d)"
    r"|(?<!\d)(?:1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    r"|(?<![\d-])(?:1[ .-])?(?:\d{3}[.-]\d{3}[ .-]?\d{4}|\d{3} \d{3}[ .-]\d{4})(?!\d)",
    "identity": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "account": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
}

#: Rounds of the network.
_ROUNDS = 8
#: Days from the first date on that form whole Gregorian cycles of 400 years: 189 x 773.
_FIRST_DATE, _DAY_SIDES = "1800-01-01", (189, 773)
#: Country code of a phone number.
_COUNTRY = "^(?:[+](?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|1(?=[ .(-]))?"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _feistel(left: str, right: str, left_size: str, right_size: str, key: str) -> str:
    """SQL for a permutation of all pairs (l, r) with l < left_size and r < right_size, as a struct.

    Each round adds a keyed hash of one side to the other, modulo that side's size.
    """
    added = lambda side: f"cast(conv(substr(sha2(concat_ws(':', {_text(key)}, {left_size}, {right_size}, i, s.{side}), 256), 1, 15), 16, 10) as bigint)"
    return (
        f"aggregate(sequence(1, {_ROUNDS}), named_struct('l', cast({left} as bigint), 'r', cast({right} as bigint)), (s, i) -> if(i % 2 = 0, "
        f"named_struct('l', (s.l + {added('r')} % {left_size}) % {left_size}, 'r', s.r), "
        f"named_struct('l', s.l, 'r', (s.r + {added('l')} % {right_size}) % {right_size})))"
    )


def _let(name: str, value: str, body: str) -> str:
    """SQL that computes a value once and uses it by name."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _digits(digits: str, key: str) -> str:
    """SQL that permutes the digit strings of one length."""
    half = f"cast(length({digits}) div 2 as int)"
    size = lambda n: f"cast(rpad('1', {n} + 1, '0') as bigint)"
    rest = f"(length({digits}) - {half})"
    pair = _feistel(f"substr({digits}, 1, {half})", f"substr({digits}, {half} + 1)", size(half), size(rest), key)
    return _let("p", pair, f"concat(lpad(p.l, {half}, '0'), lpad(p.r, {rest}, '0'))")


def _luhn(digits: str) -> str:
    """SQL for the Luhn sum, modulo 10, of a digit string without its check digit."""
    return (
        f"aggregate(split(reverse({digits}), ''), named_struct('t', 0, 'twice', true), (s, c) -> named_struct('t', "
        f"coalesce(s.t + if(s.twice, cast(cast(c as int) * 2 div 10 as int) + cast(c as int) * 2 % 10, cast(c as int)), 0), 'twice', not s.twice), s -> cast(s.t % 10 as int))"
    )


def _refill(form: str, digits: str) -> str:
    """SQL that puts new digits in the places of the old ones."""
    return (
        f"aggregate(split({form}, ''), named_struct('t', '', 'n', 1), (s, c) -> if(c between '0' and '9', "
        f"named_struct('t', coalesce(concat(s.t, substr({digits}, s.n, 1)), ''), 'n', s.n + 1), named_struct('t', coalesce(concat(s.t, c), ''), 'n', s.n)), s -> s.t)"
    )


def _number(value: str, key: str) -> str:
    """SQL for a number with separators; one with a valid Luhn check digit gets a valid one again."""
    body = "substr(d, 1, length(d) - 1)"
    checked = _let("b", _digits(body, key), f"concat(b, (10 - {_luhn('b')}) % 10)")
    valid = f"(length(d) >= 13 and ({_luhn(body)} + cast(right(d, 1) as int)) % 10 = 0)"
    return _let("d", f"regexp_replace({value}, '[^0-9]', '')", _let("n", f"if({valid}, {checked}, {_digits('d', key)})", _refill(value, "n")))


def _date(value: str, key: str) -> str:
    """SQL for a date in one of the forms; a text that is no date from 1800 to 2199 stays.

    With slashes, the month comes first only where the day cannot.  The pseudonym of such a
    date is of that kind too: the permutation is repeated until it is.
    """
    a, b = _DAY_SIDES
    day_first = f"cast(split({value}, '/')[1] as int) <= 12"
    full = f"{value} rlike '^[0-9]{{2}}[^0-9][0-9]{{2}}[^0-9]'"
    form = f"case when {value} like '%-%' then 'yyyy-MM-dd' when {value} like '%.%' then if({full}, 'dd.MM.yyyy', 'd.M.yyyy') when {day_first} then if({full}, 'dd/MM/yyyy', 'd/M/yyyy') else if({full}, 'MM/dd/yyyy', 'M/d/yyyy') end"
    date = lambda n: f"date_add(date'{_FIRST_DATE}', {n})"
    pair = _feistel(f"m div {b}", f"m % {b}", f"{a}L", f"{b}L", key)
    step = _let("p", pair, f"cast(p.l * {b} + p.r as int)")
    moved = f"aggregate(sequence(1, if(f like 'M%', 99, 1)), n, (m, j) -> if(j > 1 and day({date('m')}) > 12, m, {step}))"
    day = f"datediff(cast(try_to_timestamp({value}, f) as date), date'{_FIRST_DATE}')"
    return _let("f", form, _let("n", day, f"if(n between 0 and {a * b - 1}, date_format({date(moved)}, f), {value})"))


def _address(value: str, key: str) -> str:
    part = lambda i: f"cast(split({value}, '[.]')[{i}] as bigint)"
    pair = _feistel(f"{part(0)} * 256 + {part(1)}", f"{part(2)} * 256 + {part(3)}", "65536L", "65536L", key)
    return _let("p", pair, "concat_ws('.', p.l div 256, p.l % 256, p.r div 256, p.r % 256)")


def _long_address(value: str, key: str) -> str:
    """SQL for an IPv6 address in full; its short forms have the same pseudonym."""
    groups = lambda i: f"filter(split(coalesce(get(split(lower({value}), '::'), {i}), ''), ':'), g -> g != '')"
    zeros = f"array_repeat('0', 8 - size({groups(0)}) - size({groups(1)}))"
    whole = f"array_join(transform(concat({groups(0)}, {zeros}, {groups(1)}), g -> lpad(g, 4, '0')), ':')"
    return _let("h", f"sha2(concat({_text(key)}, ':', {whole}), 256)", "array_join(transform(sequence(0, 7), g -> substr(h, 4 * g + 1, 4)), ':')")


def _bank_account(value: str, key: str) -> str:
    """SQL for an IBAN of the same country and with the same letters; valid check digits are valid again."""
    rest = lambda text: f"aggregate(split({text}, ''), 0, (s, c) -> if(c = '', s, if(c between '0' and '9', s * 10 + cast(c as int), s * 100 + ascii(c) - 55) % 97))"
    check = f"lpad(98 - {rest(f"concat({_refill('substr(v, 5)', 'd')}, left(v, 2), '00')")}, 2, '0')"
    digits = _digits("o", key)
    changed = _let("o", "regexp_replace(substr(v, 5), '[^0-9]', '')", _let("d", digits, _refill(value, f"concat({check}, d)")))
    return _let("v", f"replace({value}, ' ', '')", f"if({rest('concat(substr(v, 5), left(v, 4))')} = 1, {changed}, {_number(value, key)})")


def _pseudonym(value: str, key: str) -> str:
    """SQL for the pseudonym of a match."""
    hashed = f"sha2(concat({_text(key)}, ':', lower({value})), 512)"
    secret = f"substr({hashed}, 1, length({value}))"
    phone = f"concat(regexp_extract({value}, {_text(_COUNTRY)}, 0), {_number(f'regexp_replace({value}, {_text(_COUNTRY)}, {_text("")})', key)})"
    by_kind = {
        "email": f"concat('user.', substr({hashed}, 1, 16), '@example.com')",
        "secret": f"if({value} = upper({value}), upper({secret}), {secret})",
        "address": _address(value, key),
        "long address": _long_address(value, key),
        "bank account": _bank_account(value, key),
        "date": _date(value, key),
        "phone": phone,
    }
    cases = " ".join(f"when {value} rlike {_text('^(?:' + PATTERNS[kind] + ')$')} then {new}" for kind, new in by_kind.items())
    return f"case {cases} else {_number(value, key)} end"


def pseudonymize(docs: DataFrame, key: str = KEY) -> DataFrame:
    """Replace personal data in `text` by pseudonyms of the same format; other columns stay.

    Adds `n_replaced`, the number of values found (0 for a null text, which stays null).
    Replaced are e-mail addresses (by keyed ones at example.com), long hexadecimal secrets,
    IPv4 and IPv6 addresses, valid dates, phone numbers (the country code stays), identity
    numbers, IBANs and account or card numbers of 13 to 19 digits; valid check digits stay valid.
    An existing column `n_replaced` is overwritten.
    """
    pattern = _text("|".join(PATTERNS.values()))
    parts = f"split(text, {pattern}, -1)"
    found = f"regexp_extract_all(text, {pattern}, 0)"
    joined = f"array_join(zip_with({parts}, found, (a, m) -> concat(a, if(m is null, '', {_pseudonym('m', key)}))), '')"
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_replaced")]
    held = docs.select(F.struct(*kept).alias("others"), F.col("text").cast("string").alias("text"))
    held = held.withColumn("found", F.expr(f"if(text rlike '[0-9@]|[a-fA-F]{{32}}', {found}, array())"))
    held = held.select("others", F.expr(f"if(size(found) > 0, {joined}, text)").alias("text"), F.expr("greatest(size(found), 0)").alias("n_replaced"))
    return held.select(*(F.col(c) if c == "text" else F.col(f"others.`{c}`") for c in docs.columns if c != "n_replaced"), "n_replaced")


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced."""
    return pseudonymize(read(spark, root, "documents").select("doc_id", "text"))
