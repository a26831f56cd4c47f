"""A small labelled table for the main-text classifier: invented pages of common layouts.

A text block that belongs to the page's main text starts with a plus sign.
"""

PAGES = [
    # Article element with short and long paragraphs.
    """<body><nav><ul><li><a href=/>Home</a></li><li><a href=/w>World</a></li><li><a href=/s>Sport</a></li></ul></nav>
    <div class="ad">Fresh bread every morning at the corner shop.</div>
    <article><h1>+Ferry returns to the northern islands</h1>
    <p>+After two winters without a boat, the islands have a ferry again, and the first crossing was sold out.</p>
    <p>+Finally.</p><p>+It sails twice a day, calls at four piers and carries up to thirty cars and their drivers.</p>
    <p>+Yes.</p></article><footer>&copy; Island Post, all rights reserved. Printed on the quay since the first boat.</footer></body>""",
    # The title alone, and a notice above it.
    """<body><div class="cookie-notice"><p>We use cookies to remember your choices and to count how often pages are read.</p>
    <button>Accept</button></div><nav><a href=/a>Archive</a></nav><article><h1>+Closed today</h1></article>
    <footer>Contact the office on weekdays between nine and five.</footer></body>""",
    # Header, sidebar, related links, newsletter form and reader comments around and within an article.
    """<body><header class="site-header"><a href=/>Garden Notes</a><p>Growing food in small places</p></header>
    <main><article><header><h1>+How to keep beans off the ground</h1></header>
    <p>+Climbing beans need a pole each, set before sowing, so that no root is hurt later on.</p>
    <h2>+Poles</h2><p>+Hazel lasts for three years. <a href=/h>Bamboo</a> lasts longer but slips in wet soil.</p>
    <ul><li>+Cut them in winter</li><li>+Two metres at least</li></ul>
    <p>+<a href=/sow>When to sow beans</a></p><p>+Tie them at the top.</p>
    <div class="share-buttons"><a href=/x>Send</a><a href=/y>Print</a></div>
    <aside><p>This text is about our seed catalogue, which has more than two hundred kinds of beans and peas.</p></aside>
    <section class="related"><h3>More from the garden</h3><a href=/1>Peas in pots</a><a href=/2>Soil for free</a></section>
    </article></main><section id="comments"><h3>3 comments</h3>
    <p>I have done it this way for years and have never lost a single plant to the wind, not even in the wet spring.</p>
    <p>Thanks!</p></section><aside class="sidebar"><h4>About me</h4><p>I garden on a balcony and write down what works.</p></aside>
    <form><label>Your address</label><p>Get a letter from the garden every month.</p></form>
    <footer><p>Write to me before copying texts or pictures.</p></footer></body>""",
    # Plain divisions without telling names.
    """<body><div><a href=/1>Start</a> <a href=/2>Trains</a> <a href=/3>Trams</a> <a href=/4>Buses</a></div>
    <div><h1>+The last tram of line nine</h1><p>+On Sunday night the last tram of line nine left the depot with two hundred people on board.</p>
    <p>+Many had brought flowers, and the driver rang the bell at every stop until the end of the line.</p><p>+Nobody wanted to get off.</p>
    <p>+From Monday on buses take over, every ten minutes by day and every half hour in the evening.</p></div>
    <div><a href=/5>Next: timetable of the new buses</a></div><div><a href=/6>Imprint</a> <a href=/7>Privacy</a></div><div>All rights reserved</div></body>""",
    """<body><table><tr><td><a href=/1>News</a></td><td><a href=/2>Letters</a></td><td><a href=/3>Search the archive</a></td></tr></table>
    <p>+The mill by the river has been standing still since the flood, but its wheel is whole and could turn again.</p>
    <p>+A group of neighbours now wants to repair the sluice and grind flour for the village bakery from next autumn on.</p>
    <p>+They need oak.</p><p>+Whoever has old beams to give away can bring them to the yard on any Saturday before noon.</p>
    <p><a href=/4>Back to the list</a></p><p><a href=/5>Top of page</a></p></body>""",
    # Menus by class name, an advert between paragraphs, a page footer without footer element.
    """<body><div id="topmenu"><span>Weather</span><span>Traffic</span></div><div class="content">
    <h1>+Storm warning for the coast</h1><p>+Winds of force ten are expected along the whole coast from this evening until tomorrow at noon.</p>
    <div class="advertisement"><p>Insure your roof now and pay nothing until spring, with the people who know every roof in town.</p></div>
    <p>+Ships should stay in port.</p><p>+The harbour office will close the outer gate as soon as the water reaches the second mark.</p></div>
    <div class="page-footer"><p>The weather office answers questions about its reports by letter only.</p></div></body>""",
    # An article that links a lot, and one that quotes its sources.
    """<body><nav><a href=/1>Books</a><a href=/2>Maps</a></nav><article><h1>+Ten maps worth a look</h1>
    <p>+<a href=/3>The oldest map of the valley</a></p><p>+<a href=/4>A map of all wells</a> from the year of the great drought</p>
    <p>+Sources: <a href=/5>town archive</a>, <a href=/6>church archive</a></p></article><footer><a href=/7>Imprint</a></footer></body>""",
    # Main text that ends the page.
    """<body><nav><a href=/1>Poems</a></nav><article><h1>+Rain</h1><p>+It came.</p><p>+It stayed.</p><p>+It went.</p></article></body>""",
    """<body><article><h1>+Opening hours</h1><p>+The reading room is open on every weekday from ten in the morning.</p><p>+Please knock first.</p></article></body>""",
    """<body><a href=/1>Home</a><h1>+The well</h1><p>+The well in the yard is older than the house and has never been dry in living memory.</p>
    <p>+Its water is cold in summer, and in winter a thin cloud of steam stands above it every morning.</p></body>""",
    """<body><a href=/1>Home</a><p>+Two boats were built on this beach last year, both from larch that grew on the hill behind it.</p><p>Printed in spring</p></body>""",
    """<body><a href=/1>Home</a><p>+The bridge is closed to carts until the new planks have dried, which takes a week of good weather.</p><div>Town hall</div></body>""",
    """<body><a href=/1>Home</a><p>+Bees need water too, so leave a shallow bowl with a few stones in it near the hives.</p><div>Printed</div></body>""",
]
