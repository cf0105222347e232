"""Value lists used to generate sample data."""

# Order statuses, in lifecycle order.
ORDER_STATUSES = (
    "pending",
    "processing",
    "shipped",
    "delivered",
    "cancelled",
    "returned",
)

# Carriers used for sample shipments.
CARRIERS = ("UPS", "FedEx", "USPS", "DHL")

# Minimum and maximum price for each product category.
PRICE_RANGES = {
    "Electronics": (50, 2000),
    "Home": (10, 500),
    "Clothing": (5, 150),
    "Books": (5, 50),
    "Toys": (5, 100),
    "Sports": (10, 300),
    "Beauty": (5, 100),
}

# Adjectives used in the first sentence of a sample review.
ADJECTIVES = (
    "great",
    "terrible",
    "excellent",
    "poor",
    "decent",
    "fantastic",
    "awful",
    "amazing",
)

# Names contain only ASCII letters because they are also used in email addresses.
FIRST_NAMES = """
    Ada Aiden Amara Anika Arjun Beatrix Bruno Camila Cedric Chiara Dalia Dmitri Edith Elias Emeka
    Esme Farah Felix Freya Gideon Greta Hana Hugo Idris Ingrid Isla Jasper Jonas Juno Kenji Kira
    Lars Leila Lucian Maeve Malik Marta Mateo Nadia Nico Noor Odette Omar Oscar Paloma Priya Quinn
    Rafael Rosa Rune Sana Silas Soren Talia Theo Uma Vera Viktor Wanda Wren Ximena Yara Yusuf Zora
""".split()

LAST_NAMES = """
    Abara Aldous Almeida Bakker Barlow Bellamy Brandt Calloway Castell Chandra Corwin Dalby Devlin
    Dunmore Eastwick Ekberg Fairlie Farouk Fontaine Galloway Garrido Halloran Hartig Ibarra Iversen
    Jansky Jarrett Kaneko Kestrel Kovar Lindqvist Lockhart Madsen Marlowe Moreau Nakano Norcott
    Novak Okoro Orsini Pellam Petrov Quarles Quiroga Rahimi Renner Rosales Sandoval Selwyn Sorensen
    Tamura Thorne Ulrich Underhill Valdez Varga Wexler Whitlock Winslow Xavier Yardley Yilmaz
    Zamora Zeller
""".split()

# The "example" top-level domain is reserved, so sample emails cannot reach a real recipient.
MAIL_DOMAINS = (
    "brightpost.example",
    "homemail.example",
    "letterbox.example",
    "swiftmail.example",
)

COMPANY_SUFFIXES = (
    "Brothers",
    "Company",
    "Goods",
    "Group",
    "Labs",
    "Supply",
    "Trading",
    "Works",
)

PRODUCT_WORDS = """
    Anchor Arrow Aurora Beacon Breeze Canyon Cascade Cedar Comet Compass Coral Crest Dune Echo Ember
    Falcon Fern Fjord Flint Glacier Grove Harbor Horizon Juniper Lagoon Lantern Maple Meadow Mesa
    Nimbus Oasis Orbit Pebble Prairie Prism Quartz Ridge Ripple Sable Spruce Summit Tundra Willow
""".split()

SENTENCE_WORDS = """
    about after again almost always arrived before better box bought colour daily delivery design
    early easy enough every family feels finish fits friend gift handle heavy home light looks made
    material month morning never often order package price quality quick quite really seems shape
    simple size small still store strong today used value very week weight well works would year
""".split()
