"""Common stop words in English, German, French and Spanish, one language per line."""

STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from have not or
    der die und das den von zu mit ist des sich nicht ein eine auf dem im für als auch
    de la le et les en un une du que est pour qui dans par pas au sur avec
    el y los se del las por con no su para es al lo una
""".split()
