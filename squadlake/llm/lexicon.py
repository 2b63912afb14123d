"""Small default word lists. Operators that use a gazetteer also accept a larger, custom one."""

from __future__ import annotations


def _words(text: str) -> frozenset[str]:
    return frozenset(text.casefold().split())


# Common given names in English, Spanish, French, German and some other languages.
GIVEN_NAMES = _words("""
    adam ahmed aisha alejandro alex alice amelia amir ana andrea andrew anna anne anthony antonio
    barbara ben betty bob brian camille carlos carmen carol charles charlotte chloe christopher
    claire daniel david diego elena elizabeth emily emma eric eva fatima felix francisco françois
    george hannah hans helen henry hiroshi isabel isabella ivan jack jacques james jane janet javier
    jean jennifer jessica john jorge josé joseph josh juan julia jürgen karen kate kevin klaus laura
    liam linda lisa louis lucas lucía lucy luis lukas manuel margaret maria maría marie mary matthew
    mei mia michael michel miguel mohammed nancy natalia nathalie nicolas noah olga oliver olivia
    omar pablo patricia paul pedro peter philippe pierre priya raj richard robert sabine sally sam
    sandra sara sarah sofia sophie stefan steven susan thomas tim tom ursula wei william wolfgang
    yuki
""")

# Common family names in the same languages.
FAMILY_NAMES = _words("""
    anderson becker bernard brown chen clark davis dubois durand fernández fischer garcia garcía
    gómez gonzález harris hernández hoffmann ivanov jackson johnson jones khan kim kumar laurent lee
    lefebvre leroy lewis lopez lópez martin martinez martínez meyer miller moore moreau müller
    nguyen patel pérez petit robinson rodriguez rodríguez rossi sánchez sato schmidt schneider
    schulz silva singh smith suzuki taylor thompson wagner walker wang weber williams wilson wright
    zhang
""")

# Honorifics that precede a name.
TITLES = _words(
    "doctor dr frau herr madame miss mlle mme monsieur mr mrs ms prof señor señora sr sra"
)

# Stop words that often begin a sentence or heading and are never names.
FUNCTION_WORDS = _words("""
    a after all also an and are as ask at be before but by call can contact dear did do does each
    every find for from has have he hello her hi his how i if in is it its my no not now of on or
    our please she so suppose thanks that the their then there these they this to was we what when
    where which who why with yes you your al con del el en la las los para por que se un una y au
    aux ce dans de des du elle est et il le les pas pour qui sur une auf das dem den der die ein
    eine er es für im ist mit nicht sich sie und von zu
""")

# Spelled-out numbers.
NUMBER_WORDS = _words("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""")

# Units of length, area, volume, mass, time, speed, physics, data and currency, in singular form.
UNITS = _words("""
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot
    ft yard mile acre hectare ml l liter litre milliliter cup pint quart gallon mg g kg milligram
    gram kilogram ton tonne ounce oz pound lb ms second sec minute min hour hr h day week month year
    mph kph knot degree celsius fahrenheit kelvin ° joule calorie watt kw volt ampere ohm newton hz
    byte kb mb gb tb percent % cent dollar euro peso rupee yen usd eur $ € £ ¥
""")

# Unit plurals not formed by appending "s", mapped to their singular form.
IRREGULAR_PLURALS = {"feet": "foot", "inches": "inch"}
