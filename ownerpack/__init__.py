"""ownerpack: profile question-bank owners and export one bundle per owner, on Spark.

The package reads a snapshot of a question bank (users, pools, items,
challenges, placements, revisions, tags) and an image store, selects the users
who own more than a threshold of items, assembles their items with tags, finds
the images those items link, and writes one folder and one zip per user.
Every step is a DataFrame transformation over all users at once.
"""

__version__ = "0.1.0"
