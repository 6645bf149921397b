"""Texts that operators must bear. All are made up."""

#: A null, an empty text, blanks only, other scripts, a very long word and a very long text.
ODD_TEXTS = [None, "", " \n\t ", "ÀÉ ß İ Σς ſK '٣²' \x85\x1c\u3000", "x" * 5000, "word and " * 9000, "one", "a\n\n  b \n c"]
