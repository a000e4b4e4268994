"""Stop word lists for English, German, French and Spanish."""

STOP_WORDS = {
    "en": """a about all also an and are as at be been but by can for from had has have he her his i if in is it its
        not of on one or she that the their there they this to was we were when which who will with would you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat im
        in ist mit nach nicht noch oder sich sie sind um und von vor war wie wird zu zum zur""",
    "fr": """à au aux avec ce cette comme dans de des du elle en est et il ils la le les mais ne nous on ou par pas
        plus pour que qui sa se ses son sont sur un une vous""",
    "es": """a al como con de del el en es esta este ha la las le lo los más no o para pero por que se sin sobre su
        sus un una y ya""",
}

ALL_STOP_WORDS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words.split()})
)
