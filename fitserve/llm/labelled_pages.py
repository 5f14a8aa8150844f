"""Labelled text blocks for training the main-text tree.

The pages are made up. Each block's first word begins with `+` if it belongs to the article and with
`-` if it doesn't; the words only matter by their number.
"""

PAGES = [
    """<html><head><title>Harbour</title></head><body>
<nav><ul><li><a href="/">-Home</a></li><li><a href="/news">-News</a></li><li><a href="/about">-About us</a></li></ul></nav>
<div class="ad">-Save a fifth on garden chairs until Sunday evening in all our shops near the harbour.</div>
<article><h1>+The harbour opens again</h1>
<p>+After two winters of work, the old harbour opened again on Monday with a small market and a brass band on the pier.</p>
<p>+Short.</p>
<p>+The town paid for half of it. <a href="/plan">The plan</a> had been drawn up by the sailing club, which also gave the benches.</p>
<ul><li>+Ferries leave at nine.</li><li>+The market is open until noon.</li></ul></article>
<aside><h3>-More stories</h3><p>-A bridge in need of paint, and who is going to pay for the painting of all its arches.</p></aside>
<footer>-Copyright The Harbour Paper. All rights reserved, also for pictures.</footer></body></html>""",
    """<html><body><header><h1>-Plain Cooking</h1><p>-Recipes for people with one pot and little time on their hands today.</p></header>
<div id="cookie-notice"><p>-We use cookies to learn which recipes you like best. By staying here you agree to all of this.</p></div>
<main><header><h2>+Lentil soup</h2></header><p>+Rinse the lentils until the water stays clear, then let them stand for an hour in fresh cold water.</p>
<h3>+What you need</h3><p>+Lentils.</p><p>+Carrots, an onion, and salt.</p>
<table><tr><td>+Lentils</td><td>+300 grams</td></tr></table>
<p>+<a href="/stock">Homemade stock</a></p></main>
<section class="comments"><h3>-Comments</h3><div><p>-I made this on a rainy Sunday and even my youngest asked for a second bowl, so thank you for it.</p></div>
<div><p>-Lovely.</p></div></section>
<form><p>-Leave a reply and tell other readers how your soup turned out this week.</p><label>-Name</label></form></body></html>""",
    """<html><body><div id="page"><div id="menu"><a href="/a">-Start</a> <a href="/b">-Walks</a> <a href="/c">-Maps</a></div>
<div id="content"><h1>+A walk along the ridge</h1><p>+The path begins behind the chapel and climbs slowly through beech woods to the ridge.</p>
<p>+From the top you see three valleys and, on clear days, the sea behind the last row of hills.</p><blockquote>+Take water with you.</blockquote></div>
<div class="sidebar"><h4>-Popular walks</h4><ul><li><a href="/1">-The mill path</a></li><li><a href="/2">-Round the lake</a></li></ul>
<p>-Sign up for one new walk in your mailbox every week, free of charge and without any adverts at all.</p></div>
<div class="footer"><p>-Walks in the hills, written by people who walk there</p></div></div></body></html>""",
    """<html><body><p><a href="/">-Home</a> | <a href="/notes">-Notes</a> | <a href="/links">-Links</a></p>
<h1>+Notes on clocks</h1><p>+A clock that is right twice a day is still wrong for most of it, as my teacher liked to say to us.</p>
<p>+I have mended eleven clocks this year, and each of them had been oiled by someone who meant well but used far too much.</p>
<p>+That is all.</p><p><a href="/older">-Older notes</a></p><p><a href="/newer">-Newer notes</a></p></body></html>""",
    """<html><body><nav><p>-You are here: travel, islands, north</p></nav><article><p>+Boats.</p><p>+Four.</p>
<p>+The island has four boats and no road, which suits the sheep and most of the people who live there all year.</p>
<div class="share"><p>-Tell your friends about this island before everybody else has been there and back again.</p></div>
<p>+<a href="/map">A map of the island</a> hangs in the shop.</p><h2>+Where to sleep</h2><p>+In the school, in summer.</p></article>
<div class="related"><h2>-Read next</h2><p>-Ten lighthouses that you can rent for a night, and one that you had better leave alone.</p></div>
<footer><p>-Written on the islands.</p><p>-Imprint</p></footer></body></html>""",
    """<html><body><div class="banner">-Sale</div><div><div><h1>+How bees find home</h1></div><div><p>+Bees learn the look of the hive on short flights before they ever gather anything.</p>
<p>+They turn back to face the door, again and again, in growing arcs.</p><p>+Then they go.</p></div></div>
<div role="contentinfo"><p>-The bee pages have been kept by the same two people since the spring of the first warm year.</p></div>
<div class="newsletter"><p>-Get the bee letter.</p></div></body></html>""",
    """<html><body><div class="site-header"><a href="/">-The Kiln</a></div><div class="layout has-sidebar sidebar-right"><div id="content">
<h1 id="how-to-share-a-kiln">+How to share a kiln</h1><p>+Four potters can share one kiln if they agree on the day, the heat and who sweeps up.</p>
<p>+We fire on Fridays, because the glaze needs a weekend to cool and nobody wants to wait for it.</p><p>+Bring your own shelves.</p></div>
<div class="sidebar"><h4>-From the shop</h4><p>-Clay by the bag, and glazes in eleven colours that we mix ourselves each spring.</p></div></div>
<div class="site-footer"><p>-The Kiln is run by its members and closed in August.</p></div></body></html>""",
    """<html><body><form id="page-form"><div class="navbar"><a href="/">-Start</a> <a href="/tides">-Tides</a></div>
<div class="widget-body"><h1>+Reading a tide table</h1><p>+The first column gives the hour of high water, and the second gives its height above the chart.</p>
<p>+Add an hour in summer, for the tables are printed in winter time.</p></div>
<div class="search-box"><p>-Search all tables since the first one was printed.</p></div></form>
<div class="comments-area"><article><p>-My grandfather kept these tables in his hat and never once got his feet wet on the way to the island.</p></article>
<article><p>-Mine is out of date.</p></article></div></body></html>""",
    """<html><body><div><a href="/">-Start</a> <a href="/mills">-Mills</a> <a href="/rivers">-Rivers</a> <a href="/contact">-Contact</a></div>
<div><h1>+The last mill on the river</h1><p>+The mill has ground rye since the year of the great flood, and its wheel has been renewed only twice.</p>
<p><a href="/wheel">+How the wheel was renewed by the pupils of the village school</a></p>
<p>+The miller opens the sluice at six, waits for the stones to warm, and listens before the first sack is poured.</p><p>+Then it turns.</p></div>
<div><a href="/imprint">-Imprint</a> <a href="/privacy">-Privacy</a> <a href="/press">-Press</a></div><div>-© 2021 The River Pages</div></body></html>""",
    """<html><body><div class="menu"><a href="/">-Markets</a></div><article><h1>+Salt company sells its ships</h1>
<p>+The salt company will sell both of its ships this spring, since the new railway carries more for less.</p>
<p class="share-price">+Shares rose by a tenth after the news and closed at their highest price since the company was founded.</p>
<p><a href="/report">+Read the full report of the company on its ships and what they carried</a></p>
<section class="related-work"><h2>+Earlier sales</h2><p>+Two other salt works had sold their ships before, and both have since bought smaller ones again.</p></section>
<p>+The crews were told on Friday.</p><p>+Copyright of the photographs stays with the crews.</p><div class="share-buttons"><a href="/s">-Share</a> <a href="/m">-Mail</a></div></article>
<div class="related-links"><a href="/1">-Who owns the railway</a></div><div>-Copyright 2020 Market News. All rights reserved.</div></body></html>""",
    """<html><body><div><ul><li><a href="/bread">-Bread</a></li><li><a href="/cakes">-Cakes</a></li><li><a href="/ovens">-Ovens</a></li></ul></div>
<div class="story"><h1>+An oven made of clay</h1><p>+Mix the clay with sand and straw, and tread it with bare feet until it no longer sticks to them.</p>
<div class="comment-policy"><p>+Builders disagree about the straw, and those who leave it out say that their ovens crack less in the first winter.</p></div>
<ul><li><a href="/sand">+Which sand to take for it</a></li><li>+Straw, cut short.</li></ul><p>+Let it dry for a week before the first fire is lit in it.</p></div>
<div class="summer-promotion"><a href="/sale">-Buy bricks now</a></div>
<div><ul><li><a href="/older">-Older posts</a></li><li><a href="/newer">-Newer posts</a></li></ul><p>-(c) 2019 the bakers of the clay oven. All rights reserved.</p></div></body></html>""",
    """<html><body><div><a href="/a">-Birds</a><br><a href="/b">-Trees</a><br><a href="/c">-Ponds</a></div><main><h1>+The heron stays</h1>
<p>+A heron has spent the whole winter at the pond behind the school, though the ice was thick for weeks.</p>
<div class="search-party"><p>+Nine children went out to look for its mate and found two nests, a boot and a very old map of the pond.</p></div>
<p><a href="/map">+The map of the pond</a></p><p>+It is fed by nobody.</p></main>
<div><p><a href="/ducks">-Ducks come back early this year</a></p><p><a href="/frogs">-Frogs cross the road at night</a></p></div>
<p>-All rights reserved. © The pond watchers</p></body></html>""",
    """<html><body><p>-© 2018 The Ferry Letter</p><ul><li><a href="/">-Start</a></li><li><a href="/all">-All letters</a></li></ul><h1>+Two ferries, one pier</h1>
<p>+Both ferries leave at noon, and since the pier has room for one, the captains toss a coin every morning.</p>
<p><a href="/coin">+The coin has a page of its own</a></p>
<p>+Nobody remembers who won first, but the smaller ferry has been ahead since the summer before last.</p></body></html>""",
    """<html><body><div>-All rights reserved by the snow watch</div><article><h2>+Snow in May</h2><p>+It snowed on the ninth of May and again on the tenth, and the apple growers lit fires between their trees.</p>
<p>+Most of the blossom was saved.</p><p>+All rights reserved.</p></article></body></html>""",
    """<html><body><div><h1>+A chair with three legs</h1><p>+A chair with three legs never rocks, whatever the floor is like, and that is why milkers like it.</p>
<p>+Cut the legs a little longer than you need, for you will shorten each of them at least once before it sits well.</p></div>
<ul><li><a href="/stools">-Stools for tall people and for small ones</a></li><li><a href="/glue">-Glue that holds</a></li><li><a href="/saws">-How to sharpen a saw at home</a></li></ul></body></html>""",
    """<html><body><div><a href="/jam">-Jam</a></div><div><a href="/jars">-Jars and their lids</a></div><div><h1>+Plum jam without sugar</h1><p>+Cook the plums for six hours and stir them more often towards the end, when they begin to stick.</p>
<p><a href="/plums">+Which plums to take if you have a choice</a></p><p>+Fill the jars to the brim while the jam still boils, and turn them over until they are cold.</p></div>
<div><a href="/pears">-Pears in their own juice, as my aunt made them</a></div><div><a href="/figs">-Figs</a></div></body></html>""",
]
