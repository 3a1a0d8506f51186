"""Seed training data for the URL model, for use until a team has its own labelled URLs.

All URLs are synthetic and use reserved example domains. Some are blocked by host and some by path,
and the allowed URLs include hard negatives for both.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from coachyard.operators.literals import create_literal_df

# Sites for gambling, adult content, pharmacy spam, advertising, link spam and piracy.
BLOCKED_HOST_URLS = """
royal-casino.example/en/lobby  www.casinoking.test/news/204  m.livecasino24.example.com/de/
casino-bonus.example.net/about  sportbets.test/fr/1871  www.bets-online.example.org/today
m.topbets365.example/es/  poker-rooms.test/guide/77  www.cashpoker.example.net/en/3310
blog.pokerbonus.example/de/archive  megajackpot.test/  www.jackpot-slots.example.com/fr/42
luckyslots.example/en/help  slots-jackpot7.test/es/918.html  adult-cams.example/en/5120
www.adultvideo.test/de/  m.adult-dating.example.org/fr/63  hot-adult.example.net/es/news
xxx-tube.test/en/2207  www.xxxcams.example/  freexxx.example.com/de/731  porn-tube.test/fr/
www.freeporn.example/en/88.html  m.pornvideo.example.net/es/4056  dietpills.test/en/shop
www.pills-online.example/de/19  m.rx-pills24.example.org/fr/  viagra-direct.test/es/640
www.buyviagra.example.com/about  viagrapills.example/en/7702  ads.clicktracker.test/en/1
banner-ads.example.net/de/  popup-ads.example/fr/350  pixel.adtracker.example.org/es/
click-tracker.test/news  linkfarm-seo.example/en/9034  www.backlinks-seo.test/de/12
buy-backlinks.example.com/fr/  spam-mailer.test/es/581  bulkspam.example.net/en/
www.spamlinks.example/archive  warez-torrent.test/en/6619  www.freewarez.example.org/de/
torrent-warez.example/fr/27  vip-casino.test/es/  casino-poker.example.org/en/5
best-bets.example.com/en/  live-bets.test/de/14  casino-bets.example/fr/  poker-bets.test/
m.star-poker.example/es/30  jackpot-casino.test/de/  gold-slots.example.org/fr/
adult-xxx.test/  www.adult-porn.example/es/  adult-chat.example.com/de/8  xxx-porn.example.org/en/
porn-cams.test/de/61  cheap-viagra.example.net/fr/  sleep-pills.test/es/  viagra-pills.example.com/
cheappills.example.net/de/9  ads-click.test/en/  ads-tracker.example/fr/4  m.ads-popup.example.org/
tracker-pixel.example.com/de/  seo-backlinks.example/es/  linkfarm-backlinks.test/fr/70
spam-linkfarm.example.org/de/  www.spam-bulk.test/fr/  seo-spam.example.com/es/3
warez-crack.example.net/es/  keygen-warez.test/
""".split()

# Spam pages injected into legitimate sites, plus ad-serving and tracking endpoints.
BLOCKED_PATH_URLS = """
www.townlibrary.example/wp-content/best-casino-bonus  gardenclub.test/en/online-casino-77
m.bakery.example.com/casino/free-spins  parish.example.org/de/casino-jackpot.html
choir.test/forum/poker-bonus-code  www.rowing.example/fr/online-poker-cash
blog.pottery.example.net/poker-slots-312  museum.test/uploads/jackpot-slots
www.dentist.example/es/sports-bets-bonus  hiking.example.com/forum/top-bets-today
school.test/wp-content/buy-viagra-online  m.florist.example/en/generic-viagra-pills
www.carpenter.example.org/viagra/order  chess.test/de/diet-pills-discount
blog.sailing.example/buy-pills-online-9  theatre.example.net/uploads/xxx-video
www.camping.test/fr/free-porn-video  birds.example/adult/xxx-cams
m.cycling.example.com/porn/xxx-418  orchard.test/es/adult-cams-live
www.weather.example/ads/click/5521  recipes.example.org/ads/banner/728x90
daily.test/adserver/click  m.herald.example/tracker/pixel.gif
www.gazette.example.net/ads/tracker/pixel  forum.test/warez/keygen-crack
blog.radio.example/en/serial-keygen-download  www.college.example.com/files/crack-keygen-torrent
maps.test/casino-slots  townhall.test/casino-bets  painting.test/poker-jackpot
hardware.test/jackpot-casino-bonus  knitting.example/sports-bets  www.cinema.example/adult-porn
www.poetry.test/xxx-adult-cams  m.football.test/porn-cams  www.geology.test/cheap-viagra-pills
m.journal.test/ads/tracker/click  astronomy.example.com/ads/banner  alphabet.test/warez-torrent
""".split()

# Legitimate pages, including ones on the hosts above and ones that resemble blocked keywords.
ALLOWED_URLS = """
www.townlibrary.example/opening-hours  gardenclub.test/en/roses-77  m.bakery.example.com/bread/rye
parish.example.org/de/2019.html  choir.test/forum/rehearsals  www.rowing.example/fr/regatta
blog.pottery.example.net/glazes-312  museum.test/uploads/catalogue  www.dentist.example/es/citas
hiking.example.com/forum/top-trails-today  school.test/wp-content/timetable
m.florist.example/en/order-online  www.carpenter.example.org/tables/order  chess.test/de/4410
blog.sailing.example/buy-a-boat-9  theatre.example.net/uploads/trailer-video
www.camping.test/fr/free-pitches  birds.example/owls/live  m.cycling.example.com/routes/418
orchard.test/es/manzanas  www.weather.example/forecast/5521  recipes.example.org/soups/728
daily.test/politics  m.herald.example/sports/results  www.gazette.example.net/letters/
forum.test/help/keyboard  blog.radio.example/en/podcast-download  www.college.example.com/files/
alphabet.test/en/letters  www.diabetes-care.example/de/  m.betterhomes.example.net/fr/2051
caterpillars.example.org/es/  www.pillowshop.test/en/660  crossroads.example/de/news
www.beads.example.com/fr/37  racetrack.test/es/1904  m.soundtracks.example/en/
www.dairy-farm.example.net/de/815  farmers-market.test/fr/  occasions.example.org/en/7243
www.software.example/es/docs  hardware.test/en/3098.html  freedom.example.com/de/about
encyclopedia.test/wiki/Bridge  www.dictionary.example.org/fr/5576/  docs.example.net/en/guide/12
university.example/research/physics  m.journal.test/es/9482  www.science.example.com/en/archive
blog.history.example.org/de/1307  townhall.test/  www.ministry.example/en/reports/2016
m.railway.example.net/fr/horaires  hospital.example.org/es/6035  www.poetry.test/en/241.html
blog.mathematics.example/de/8860/  astronomy.example.com/fr/  www.geology.test/es/news/95
m.translate.example/en/help  bookshop.example.net/de/4729  www.orchestra.example.org/fr/about
blog.travel.test/es/3164  knitting.example/en/shop  www.nature.example.net/de/
m.football.test/fr/7058  economics.example.org/en/26  www.lawreview.example/es/archive
blog.programming.example.com/en/1193  maps.test/de/502/  www.archive.example.net/fr/6871.html
m.health.example.org/en/  painting.test/es/8317  www.cinema.example/de/today
""".split()


def build_seed_url_labels(spark: SparkSession) -> DataFrame:
    """Return the seed URLs as a DataFrame of ``url`` and the boolean label ``blocked``.

    The data is augmented by swapping paths between each blocked host and an allowed one, so the
    model does not attribute the label to either path.
    """
    labels = dict.fromkeys(BLOCKED_HOST_URLS + BLOCKED_PATH_URLS, True) | dict.fromkeys(
        ALLOWED_URLS, False
    )
    for blocked_url, allowed_url in zip(BLOCKED_HOST_URLS, cycle(ALLOWED_URLS)):
        for host_source, path_source in (
            (blocked_url, allowed_url),
            (allowed_url, blocked_url),
        ):
            labels[
                f"{host_source.partition('/')[0]}/{path_source.partition('/')[2]}"
            ] = labels[host_source]
    rows = [(f"https://{url}", blocked) for url, blocked in labels.items()]
    return create_literal_df(spark, "url string, blocked boolean", rows)
