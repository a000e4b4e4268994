"""Synthetic labelled sentences with PII and hard negatives, for training when no annotated text is available."""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.expressions import bind
from tillwise.operators.frames import alias_columns

# In a format string, each of these placeholders is replaced by one character sampled from its alphabet.
ALPHABETS = {
    "#": digits,
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "%": digits + "abcdef",
    "&": digits + ascii_uppercase,
    "*": digits + ascii_letters,
}
PREFIX_FORMATS = [
    "",
    "~~~~~ ~~ ",
    "^~~~ ~~~~~~~, ~~~ ~~~~~ ~~ ~~~~~~ ~~~~ ",
    "~~~~~~.\n",
    "~~~~ | ",
    "~~~!! ",
]
SUFFIX_FORMATS = [
    "",
    ". ^~~~ ~~",
    ", ~~~ ~~~~~",
    " ~~~~~~ ~~ ~~~",
    "\n^~~~~",
    " | ~~~~",
]

PHONE_FORMATS = "(###) ###-####|###-###-####|###.###.####|0## #### ####|0### #######|0# ## ## ## ##|0###/#######"
BARE_NUMBER_FORMATS = "##########|#########|###-####|### ### ###|########|## ### ## ##"
LONG_NUMBER_FORMATS = "################|#### #### #### ####|####-####-####-####|###############|#############"
DATE_FORMATS = "##/##/19##|19##-##-##|#.#.19##|##.##.20##|20##-##-##"
HEX_CODE_FORMATS = f"{'%' * 18}|{'%' * 32}|{'%' * 40}|{'%' * 64}"
PASSWORD_FORMATS = (
    f"{HEX_CODE_FORMATS}|{'*' * 12}|{'*' * 32}|~~~~~~#|^~~~~~##!|~~~~~~~~"
)
API_KEY_FORMATS = (
    f"AKIA{'&' * 16}|AKIA{'^' * 16}|ghp_{'*' * 36}|sk_live_{'*' * 24}|AIza{'*' * 35}"
)

# (PII kind or None for a negative example, value formats, context phrases). Formats and phrases are "|"-delimited.
TEMPLATES = (
    (
        "email",
        "~~~~ [at] ~~~~~ [dot] com|~~~.~~~~(at)~~~~~~.org|~~~~~ at ~~~~ dot net|~~~~## @ ~~~~.de",
        "{}|mail {}",
    ),
    (
        "ip",
        "2001:db8::%%%:%%%%|2001:db8:%%%%:%%%%:%%%%:%%%:%%%%:%%%%|fe80::%%%%:%%%%:%%%%:%%%%",
        "{}|host {}",
    ),
    (
        "card",
        LONG_NUMBER_FORMATS,
        "card {}|card number: {}|my Visa is {}|Kreditkarte {}|carte n° {}|tarjeta {}",
    ),
    ("phone", PHONE_FORMATS, "{}|{}|call me at {}|Tel.: {}"),
    (
        "phone",
        f"{BARE_NUMBER_FORMATS}|+## ######",
        "phone {}|phone number is {}|call {}|Tel. {}|mobile: {}|teléfono {}",
    ),
    (
        "iban",
        "DE## #### #### #### #### ##|GB##^^^^##############|FR## #### #### #### #### #### ###",
        "{}|IBAN: {}",
    ),
    ("national_id", "###-##-####", "{}|SSN {}|social security number: {}"),
    (
        "national_id",
        "#########|^########|########^|### ## ####",
        "SSN: {}|passport number {}|DNI {}|tax ID is {}",
    ),
    (
        "birth_date",
        DATE_FORMATS,
        "born {}|born on {}|date of birth: {}|DOB {}|geboren am {}|née le {}",
    ),
    (
        "secret",
        PASSWORD_FORMATS,
        'password={}|password: {}|token = "{}"|api_key=\'{}\'|secret = {}|"token": "{}"',
    ),
    ("secret", f"{HEX_CODE_FORMATS}|{'*' * 32}", "Bearer {}|the key is {}"),
    ("secret", API_KEY_FORMATS, "{}|{}|use {}|id: {}"),
    (
        None,
        f"{BARE_NUMBER_FORMATS}|{LONG_NUMBER_FORMATS}",
        "{}|order {}|invoice no. {}|tracking number: {}|{} units|{} EUR|/p/{}",
    ),
    (
        None,
        f"{PHONE_FORMATS}|###-##-####",
        "order {}|part number {}|SKU {}|ticket {}|serial: {}",
    ),
    (None, DATE_FORMATS, "{}|on {}|published {}|updated: {}|due {} at noon|call on {}"),
    (
        None,
        HEX_CODE_FORMATS,
        '{}|commit {}|sha: {}|checksum={}|id = "{}"|/files/{}.png',
    ),
    (
        None,
        "~~~~~~~~|^~~~~~|~~~~~~#|~~~~_~~~~|//~~~~.org/~~~|#######",
        'Note: {}|name = "{}"|mode={}|https:{}',
    ),
    (
        None,
        "19##-20##|##:##:##|#.###.###|#.########|### ### ### ### ###|# # # # # # # #|##.##.3##.####",
        "{}|from {}",
    ),
    (None, "978-#-###-#####-#|#.##.####|+#.##|+## (##)", "{}|ISBN {}|version {}"),
    (None, "~~~~ at ~~~~~~.com|~~~~~~~~~ at www.~~~~~.org|~~ at #.##", "{}"),
    (
        None,
        f"%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%|~~~~-~~~~~~-20##-~~~~~~~|{'^' * 20}|{'^' * 23}",
        "{}|/{}|see {}",
    ),
)


def _pick_by_hash(options: Column, salt: str) -> Column:
    return bind(
        options, lambda items: items[F.pmod(F.hash("id", F.lit(salt)), F.size(items))]
    )


def _fill_placeholders(format_string: Column, salt: str) -> Column:
    alphabets = F.create_map(
        *(F.lit(part) for entry in ALPHABETS.items() for part in entry)
    )

    def sample_char(placeholder: Column, i: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, placeholder), placeholder)
        index = F.pmod(
            F.hash("id", i, F.lit(salt)), F.greatest(F.length(alphabet), F.lit(1))
        )
        return alphabet.substr(index + 1, F.lit(1))

    return F.concat_ws("", F.transform(F.split(format_string, ""), sample_char))


def synthetic_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` with its labelled PII ``spans``."""

    def get_template_field(index: int) -> Column:
        return _pick_by_hash(
            F.lit([template[index] for template in TEMPLATES]), "template"
        )

    phrase_parts = F.split(
        _pick_by_hash(F.split(get_template_field(2), r"\|"), "phrase"), r"\{\}"
    )
    parts_df = spark.range(count, numPartitions=1).select(
        *alias_columns(
            kind=get_template_field(0),
            before=F.concat(
                _fill_placeholders(
                    _pick_by_hash(F.lit(PREFIX_FORMATS), "filler"), "before"
                ),
                phrase_parts[0],
            ),
            value=_fill_placeholders(
                _pick_by_hash(F.split(get_template_field(1), r"\|"), "shape"), "value"
            ),
            after=F.concat(
                phrase_parts[1],
                _fill_placeholders(
                    _pick_by_hash(F.lit(SUFFIX_FORMATS), "ending"), "after"
                ),
            ),
        )
    )
    span = F.struct(
        *alias_columns(
            start=F.length("before"), end=F.length("before") + F.length("value")
        ),
        "kind",
    )
    spans = F.when(F.isnotnull("kind"), F.array(span)).otherwise(F.array())
    return parts_df.select(
        *alias_columns(text=F.concat("before", "value", "after"), spans=spans)
    )
