"""Day and month names of the calendar dimension in its four languages.

Each language keeps its own capitalisation.  Days run Sunday first, matching the
calendar's day numbering (Sunday is 1); months run January first.
"""

DAY_NAMES = {
    "english": ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"],
    "spanish": ["domingo", "lunes", "martes", "miércoles", "jueves", "viernes", "sábado"],
    "french": ["dimanche", "lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi"],
    "german": ["Sonntag", "Montag", "Dienstag", "Mittwoch", "Donnerstag", "Freitag", "Samstag"],
}

MONTH_NAMES = {
    "english": ["January", "February", "March", "April", "May", "June", "July", "August",
                "September", "October", "November", "December"],
    "spanish": ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
                "septiembre", "octubre", "noviembre", "diciembre"],
    "french": ["janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août",
               "septembre", "octobre", "novembre", "décembre"],
    "german": ["Januar", "Februar", "März", "April", "Mai", "Juni", "Juli", "August",
               "September", "Oktober", "November", "Dezember"],
}

LANGUAGES = tuple(DAY_NAMES)
