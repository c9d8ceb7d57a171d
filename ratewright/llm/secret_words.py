"""Word lists used to compute features for candidate secrets."""

# Substrings of variable and key names that typically hold credentials.
SECRET_NAMES = "pass pwd secret token key credential auth bearer signature".split()

# Substrings of names whose values look random but are not sensitive.
PUBLIC_NAMES = "commit sha md5 hash checksum digest etag uuid guid _id version revision integrity order trace".split()

# Words that indicate a placeholder value.
PLACEHOLDER_WORDS = "example sample dummy fake placeholder replace".split()

# Credential prefixes used by well-known services and formats.
ISSUER_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- xoxb- xoxp- sk_live_ sk- npm_ hf_ eyJ -----BEGIN"
).split()

# Path substrings that suggest placeholder values and real configuration, respectively.
SAMPLE_PATHS = "test example sample fixture mock doc readme lock".split()
SETTINGS_PATHS = "env config settings secret credential deploy prod".split()

# Words commonly used in identifiers and placeholders.
DICTIONARY = (
    "access account admin api application array auth base buffer builder cache change class client code config "
    "connection context controller count create data database default delete demo dummy element enter error event "
    "example exception factory false field file format function get handler header here host index input insert "
    "instance item key label length list local manager message method mode model name none null number object "
    "option output param password path placeholder private property provider public query read redacted replace "
    "request required resource response result sample secret server service session set size source state string "
    "table test text this time token true type undefined update user value version view with write xxx your"
).split()
