"""A small labelled table of URLs, from which the URL filter learns what unwanted sites look like.

The sites are invented and stand under the reserved ``example`` domains. Every site occurs under
each ending and with each kind of path, so that neither of these decides a verdict.
"""

from __future__ import annotations

ENDINGS = ("com", "org", "net")
PATHS = ("/en/17", "/de/204.html", "/fr/3311/", "/es/58", "/")

#: Gambling, adult content, advertising and tracking, pills, loans and pirated files.
BLOCKED = """
    grand-casino casino-royal slots-casino casino-night online-poker poker-night lucky-slots free-slots
    jackpot-win big-jackpot sports-bets bet-now betting-tips best-bets live-betting roulette-win free-spins
    adult-video adult-chat adult-photos adult-club xxx-movies xxx-photos sexy-cams live-cams sexy-chat
    porn-tube free-porn porn-movies hot-singles ads-server ads-exchange banner-ads click-ads popup-ads
    ad-tracker pixel-tracker click-tracker track-visits cheap-pills diet-pills cheap-viagra viagra-pills
    quick-loans payday-loans quick-money free-money win-prizes win-money crack-keygen free-cracks
    warez-files free-warez free-torrents torrent-movies cheap-replicas replica-watches
""".split()

#: Sites of the kind that a corpus of texts is made of.
ALLOWED = """
    city-library museum harbour-museum botany gardening weather mountain-weather university physics
    chemistry school teachers newsroom morning-news local-news history old-maps travel railways
    cooking bread-recipes kitchen literature poetry novels translation dictionary grammar theatre
    orchestra music-school painting photography architecture bridges engineering software compiler
    database astronomy telescope geology rivers ocean forest birds butterflies farming beekeeping
    medicine hospital nursing parliament courts statistics elections economy football swimming
    cycling chess knitting pottery woodwork letters journal essays thoughts notebook archive
    heritage churches monuments tourism hiking mountaineering sailing fishing horses veterinary
    mathematics geometry philosophy psychology sociology theology linguistics archaeology
    carpentry electronics furniture textiles insurance-law patents standards city-council
    fire-brigade water-board public-transport post-office book-club film-society youth-choir
    village-fair old-town farm-shop tea-house bicycle-repair school-garden
""".split()


def labelled_urls() -> list[tuple[str, str]]:
    """(url, verdict) for each site and ending, the paths taking turns."""
    sites = [(name, "block") for name in BLOCKED] + [(name, "allow") for name in ALLOWED]
    return [
        (f"https://{name}.example.{ending}{PATHS[(i + j) % len(PATHS)]}", verdict)
        for i, (name, verdict) in enumerate(sites)
        for j, ending in enumerate(ENDINGS)
    ]
