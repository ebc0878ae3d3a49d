"""Schemas and column names for daily quotes: wire format, raw history, clean rows and warehouse rows."""

# Maps the endpoint's field names, in wire order, to warehouse column names.
WAREHOUSE_NAMES = {
    "Ngay": "ngay",  # trading date
    "GiaDieuChinh": "gia_dieu_chinh",  # adjusted price
    "GiaDongCua": "gia_dong_cua",  # close
    "ThayDoi": "thay_doi_gia",  # change, formatted as "amount(percent %)"
    "KhoiLuongKhopLenh": "khoi_luong_khop_lenh",  # order-matched volume
    "GiaTriKhopLenh": "gia_tri_khop_lenh",  # order-matched value
    "KLThoaThuan": "kl_thoa_thuan",  # negotiated volume
    "GtThoaThuan": "gt_thoa_thuan",  # negotiated value
    "GiaMoCua": "gia_mo_cua",  # open
    "GiaCaoNhat": "gia_cao_nhat",  # high
    "GiaThapNhat": "gia_thap_nhat",  # low
    "code": "code",  # symbol
}

WIRE_FIELDS = tuple(WAREHOUSE_NAMES)
CELL_FIELDS = tuple(field for field in WIRE_FIELDS if field != "code")
NUMERIC_FIELDS = tuple(
    field for field in CELL_FIELDS if field not in ("Ngay", "ThayDoi")
)

# Histories and the keyed store use the lowercased wire field names as column names.
CELL_COLUMNS = tuple(field.lower() for field in CELL_FIELDS)
COLUMN_TO_FIELD = {field.lower(): field for field in WIRE_FIELDS}
MEASURE_COLUMNS = tuple(name for name in CELL_COLUMNS if name != "ngay")
# Holds all measures of a history row as one CSV string for steps that only pass the row through.
PACKED_COLUMN = "packed_measures"
VOLUME_COLUMNS = ("khoiluongkhoplenh", "klthoathuan")
PRICE_COLUMNS = ("giadieuchinh", "giadongcua", "giamocua", "giacaonhat", "giathapnhat")

QUOTE_KEY = ("code", "ngay")
POSITION_COLUMNS = ("partition_no", "msg_offset")
LOG_ORDER = ("msg_offset", "partition_no")

MESSAGE_COLUMNS = ("topic", *POSITION_COLUMNS, "sent_at", "msg_key", "msg_value")
CLEAN_COLUMNS = (*CELL_COLUMNS, "code")
WAREHOUSE_NUMERIC_COLUMNS = (
    *(WAREHOUSE_NAMES[field] for field in CELL_FIELDS if field != "Ngay"),
    "thay_doi_phan_tram",
)
WAREHOUSE_COLUMNS = ("ngay", "code", *WAREHOUSE_NUMERIC_COLUMNS)

CELLS_SCHEMA = ", ".join(f"{name} string" for name in CELL_COLUMNS)
CLEAN_SCHEMA = ", ".join(
    [
        "ngay date",
        *(
            f"{name} {'bigint' if name in VOLUME_COLUMNS else 'double'}"
            for name in MEASURE_COLUMNS
        ),
        "code string",
    ]
)
WAREHOUSE_SCHEMA = ", ".join(
    [
        "ngay date",
        "code string",
        *(f"{name} double" for name in WAREHOUSE_NUMERIC_COLUMNS),
    ]
)
POSITION_SCHEMA = "partition_no int, msg_offset bigint"
MESSAGE_SCHEMA = f"topic string, {POSITION_SCHEMA}, sent_at timestamp, msg_key binary, msg_value binary"
ATTEMPT_SCHEMA = (
    "run_id bigint, code string, page_index int, attempt_no int, "
    "requested_at timestamp, elapsed_ms int, http_status int, body string"
)


def get_warehouse_name(column_name: str) -> str:
    return WAREHOUSE_NAMES[COLUMN_TO_FIELD[column_name]]
