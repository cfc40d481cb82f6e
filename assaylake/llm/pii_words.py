"""Gazetteer for the PII tagger, used for span features and to generate training examples."""

# Common given and family names, street types, months, top-level domains, and suffixes of non-person entity names.
WORD_LISTS = {
    "given": "Ahmed Alice Ana Andrea Anna Antonio Barbara Bob Carlos Carmen Charles Christopher Claire Daniel David"
    " Elena Elizabeth Emily Emma Fatima Francisco George Hans Helen Isabel Ivan James Jane Javier Jean Jennifer Jessica"
    " John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucia Luis Manuel Margaret Maria Marie Mark Mary"
    " Matthew Michael Michel Mohammed Monika Nancy Nathalie Nicolas Olga Olivia Patricia Paul Pedro Peter Petra"
    " Philippe Pierre Priya Raj Richard Robert Sandra Sarah Sophie Stefan Steven Susan Thomas Ursula Wei William Yuki",
    "family": "Anderson Bernard Brown Chen Clark Davis Dubois Fernández Fischer Garcia Ivanov Johnson Jones Khan Kim"
    " Lopez Martin Martínez Miller Moreau Müller Nguyen O'Brien Patel Rossi Sánchez Schmidt Schneider Singh Smith"
    " Taylor Wang Weber Williams Wilson Zhang",
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard Way Court",
    "month": "January February March April May June July August September October November December",
    "domain": "com org net de fr es io edu",
    "thing": "University Foundation Institute Company License Project Group Bank Museum Council Times Software Public",
}
