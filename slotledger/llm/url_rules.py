"""Default URL rules: site-specific overrides and patterns for unwanted pages."""

from slotledger.llm.url_filter import pattern_rule, site_rule

SITE_RULES = (
    site_rule("allow", "org", "/"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)

# Whitespace-separated glob patterns, keyed by (verdict, category, URL part).
_PATTERNS = {
    (
        "block",
        "adult",
        "host",
    ): "adult xxx porn porno sex escort escorts camgirls hentai nude nsfw",
    ("block", "adult", "path"): "/xxx/ /porn/ /nsfw/ /adult-videos/ /escorts/",
    ("block", "gambling", "host"): """
        casino casinos bet bets betting poker roulette blackjack jackpot sportsbook free-spins
        online*slots""",
    ("block", "gambling", "path"): "/online-casino /free-spins /no-deposit-bonus",
    (
        "block",
        "drugs",
        "host",
    ): """
        pills viagra cialis steroids no-prescription cheap*pharmacy cheap*meds buy*rx""",
    ("block", "drugs", "path"): "buy-*-pills buy-*-without-prescription",
    (
        "block",
        "advertising",
        "host",
    ): """
        ads adserver adservice adclick popunder banners tracker clicktrack ad-track affiliates""",
    (
        "block",
        "advertising",
        "path",
    ): "/adserver/ /adclick /banner-ads/ /pixel.gif /click?*aff_id=",
    ("block", "spam", "host"): """
        spam linkfarm link-farm content-farm backlinks buy*followers payday*loans replica*watches
        essay*writing parked-domain""",
    ("block", "piracy", "host"): "warez keygen torrent torrents nulled crack*download",
    ("block", "malware", "host"): "phishing malware verify*account secure*login*update",
    ("block", "no content", "path"): """
        /wp-login.php /wp-admin/ /xmlrpc.php /cdn-cgi/ /captcha add-to-cart= replytocom=
        phpsessid= jsessionid=""",
    (
        "allow",
        "education",
        "host",
    ): "adult-education adult-learning adult-literacy sex-education",
    ("allow", "security", "host"): "anti-spam anti-malware anti-phishing",
}
PATTERN_RULES = tuple(
    pattern_rule(*key, glob)
    for key, globs in _PATTERNS.items()
    for glob in globs.split()
)
URL_RULES = SITE_RULES + PATTERN_RULES
