"""Code-to-label tables and the frequency-layer scheme.

Spelling and case are part of the output: the reports print these labels
verbatim. Note that the "reserved" flag has opposite polarity in the LTE and
the 3G vocabularies; the cell sheet keeps both as they are.
"""

from __future__ import annotations

# RF-sharing mode of an LTE node (MNL_R object), by code.
RF_SHARING = {
    0: "none",
    1: "UTRAN-EUTRA",
    2: "UTRAN-GERAN",
    3: "EUTRA-GERAN",
    4: "UTRAN-GERAN/CONCURRENT",
    5: "EUTRA-GERAN/CONCURRENT",
    6: "EUTRA-EUTRA",
    7: "EUTRA-EUTRA/EUTRA-GERAN",
    8: "EUTRA-CDMA",
}

# Antenna channel direction, by code.
CHANNEL_DIRECTION = {1: "TX", 2: "RX"}

# Downlink MIMO mode of an LTE carrier, by code.
DL_MIMO_MODE = {
    0: "SingleTX",
    10: "TXDiv",
    11: "4-way TXDiv",
    30: "Dynamic Open Loop MIMO",
    40: "Closed Loop Mimo",
    41: "Closed Loop MIMO (4x2)",
    43: "Closed Loop MIMO (4x4)",
}

# Administrative state of an LTE cell, by code.
LTE_ADMIN_STATE = {1: "unlocked", 2: "shutting down", 3: "locked"}

# LTE cell barring flag (SIB), by code.
LTE_CELL_BARRED = {0: "barred", 1: "notBarred"}

# LTE reservation flag for the primary PLMN (SIB), by code.
LTE_PRIM_PLMN_CELLRES = {0: "Not Reserved", 1: "Reserved"}

# 3G cell administrative state, by code.
UMTS_ADMIN_STATE = {0: "Locked", 1: "Unlocked"}

# 3G cell barring flag, by code.
UMTS_CELL_BARRED = {0: "Barred", 1: "Not barred"}

# 3G cell reservation flag, by code (0 means reserved here, unlike LTE).
UMTS_CELL_RESERVED = {0: "Reserved", 1: "Not reserved"}

# Frequency layers: cell numbers 1-10, 11-20, ... 101-110 map to these labels
# in this order; 0 and numbers above 110 have no layer.
LAYER_LABELS = (
    "L2100",
    "L1900",
    "L700",
    "L2100-3",
    "NA1",
    "NA2",
    "L600",
    "NA3",
    "NA4",
    "NA5",
    "L2100-2",
)

# Width of one layer's block of cell numbers.
LAYER_WIDTH = 10

# Technology tags carried by snapshot names.
LTE_TAG = "LTE_CFG_QUERRY"
UMTS_TAG = "3G_CFG_QUERRY"
TECH_TAGS = {"LTE": LTE_TAG, "3G": UMTS_TAG}
