"""Codes and lookup tables for the warehouse and its carrier service."""

# Distribution centre code used by scanners and the carrier service.
WAREHOUSE = "ADC"

# Shipment statuses; 81 to 85 occur only in the shipment history.
OPEN = 60
CLOSED = 80
INVOICED = 81
CARTON_MISMATCH = 82
CARTONS_VERIFIED = 83
ORDER_MISMATCH = 84
VERIFIED = 85
CANCELLED = 120

# Maps each post-invoicing status to its invoice_verified letter in the shipment history.
VERIFICATION_LETTERS = {
    INVOICED: "K",
    CARTON_MISMATCH: "K",
    CARTONS_VERIFIED: "L",
    ORDER_MISMATCH: "O",
    VERIFIED: "Y",
}

# Carton statuses.
LOADED = 50
MAX_LABELLED_STATUS = 51
SHIPPED = 90

# Sentinel values used as the shipped carton count when a shipment has no shipped cartons.
SHIPMENT_NOT_FOUND = -8
ONLY_LOADED = -6
ONLY_ASSIGNED = -5

# Document types, and the lowest status at which a document is void.
LABEL_DOC = "1"
REPORT_DOC = "3"
VOID_DOC = 99

# Packing sites with their own ship via rules; all other sites use the default site's rules.
SITES_WITH_CUSTOM_RULES = ("GE", "GW")
DEFAULT_SITE = "AV"

# Carrier codes: the parcel carrier, and the warehouse's internal code for shipments handed to it.
PARCEL_CARRIER = "UPS"
HOUSE_CARRIER = "ITGL"

# International ship vias, which require customs documents.
INTERNATIONAL_VIAS = ("UTST", "UTSA", "UCEX", "UCST")

# Maps house carrier ship vias to their parcel carrier equivalents.
CARRIER_VIA_MAP = {
    "IUE1": "UE1D",
    "IUE2": "UE2D",
    "IUEG": "UEGD",
    "IUW1": "UW1D",
    "IUW2": "UW2D",
    "IUWG": "UWGD",
    "IUA1": "UA1D",
    "IUA2": "UA2D",
    "IUAG": "UAGD",
}

# House carrier ship vias whose trailers are invoiced through the carrier service.
INVOICED_VIAS = (
    "IUE1",
    "IUE2",
    "UE2D",
    "IUEG",
    "IUW1",
    "IUW2",
    "IUWG",
    "IUA1",
    "IUA2",
    "IUAG",
)

# Alternate ship vias that route a trailer through the carrier service, regardless of carrier.
INVOICED_ALTERNATES = ("UWGD", "UW3D", "UW2D", "UW1D", "UEGD", "UE3D", "UE2D", "UE1D")

# All parcel ship vias; cartons with any other ship via are shipped as freight.
PARCEL_VIAS = (
    *INTERNATIONAL_VIAS,
    *CARRIER_VIA_MAP,
    "FA1D",
    "FA2D",
    "FAGD",
    "FE1D",
    "FE2D",
    "FEGD",
    "FW1D",
    "FW2D",
    "FWGD",
    "UA3D",
    "UE1D",
    "UE2D",
    "UE3D",
    "UEGD",
    "UP1D",
    "UP2D",
    "UPCN",
    "UPG",
    "UPWW",
    "USTD",
    "UW1D",
    "UW2D",
    "UW3D",
    "UWEX",
    "UWGD",
    "UWSS",
)

# Number of cartons the carrier service expects per load request.
CARTONS_PER_REQUEST = 100

# Carrier service error code for a trailer that is already loaded.
ALREADY_LOADED = 547

# Message contexts for the four carrier operations and for label re-downloads.
CREATE_CONTEXT = "CREATE SHIP UNITS"
CANCEL_CONTEXT = "CANCEL SHIP UNITS"
LOAD_CONTEXT = "LOAD SHIP UNITS"
MANIFEST_CONTEXT = "MANIFEST TRAILER"
GET_LABEL_CONTEXT = "GET SHIP UNIT LABEL"
CONTEXTS = (
    CREATE_CONTEXT,
    CANCEL_CONTEXT,
    LOAD_CONTEXT,
    MANIFEST_CONTEXT,
    GET_LABEL_CONTEXT,
)

# Ship notice (ASN) types.
CARTON_NOTICE = "LPNLevelASN"
ORDER_NOTICE = "POLevelASN"

# Command types.
PRINT = "Printer"
CREATE = "CreateShipUnit"
CANCEL = "CancelShipUnit"
UPGRADE = "UpgradeShipUnit"
GET_LABEL = "GetShipUnitLabel"
LOAD = "LoadShipUnits"
MANIFEST = "ManifestTrailer"
LOAD_AND_INVOICE = "LoadAndInvoice"
SHIPMENT_COMMANDS = (LOAD, MANIFEST, LOAD_AND_INVOICE)
COMMAND_TYPES = (PRINT, CREATE, CANCEL, UPGRADE, GET_LABEL, *SHIPMENT_COMMANDS)
