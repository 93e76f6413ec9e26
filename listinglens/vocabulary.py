"""Constants for the values the listing service writes to its tables and the labels used in reports.

Edit this module for deployments that use different service names, log types or code lists.
"""

# Local time is a fixed number of hours ahead of UTC; there is no daylight saving.
UTC_OFFSET_HOURS = 9

# Values of the env column.
PRODUCTION = "RELEASE"
ENVIRONMENTS = (PRODUCTION, "TEST")

# Values of the servicetype column.
MARKET = "MARKET"
COURIER = "COURIER"

# Values of the logtype column.
MARKET_LISTING = "MarketListingLog"
MARKET_RANK_LISTING = "MarketRankListingLog"
MARKET_FRANCHISE_LISTING = "MarketFranchiseListingLog"
MARKET_SEARCH = "MarketSearchLog"
MARKET_CURATION = "MarketCurationLog"
COURIER_LISTING = "CourierListingLog"
COURIER_SEARCH = "CourierSearchLog"
COURIER_INQUIRY = "CourierInquiryLog"
LOGTYPES = (
    MARKET_LISTING,
    MARKET_RANK_LISTING,
    MARKET_FRANCHISE_LISTING,
    MARKET_SEARCH,
    MARKET_CURATION,
    COURIER_LISTING,
    COURIER_SEARCH,
    COURIER_INQUIRY,
)

# Values of main_cd in the code table, and the sentinel district code for "no district".
PROVINCE_CODE_GROUP = "B0006"
DISTRICT_CODE_GROUP = "B0007"
NEIGHBORHOOD_CODE_GROUP = "B0008"
CATEGORY_CODE_GROUP = "B0013"
PLACEHOLDER_DISTRICT = "99999"

# Ad tiers, cheapest first. NO_AD marks a shop that was served without an ad.
NO_AD = "NONE"
AD_TIERS = (NO_AD, "BASIC", "PLUS", "PREMIUM")

# Audit result flags, and the sentinel rank for a shop that was not shown.
SHOWN = "O"
NOT_SHOWN = "X"
NO_RANK = -99

# Peak report titles, and the mapping from logtype suffix to request family.
TOTAL_TITLE = "Total"
SERVICE_TITLES = {MARKET: "Market", COURIER: "Courier"}
FAMILY_SUFFIXES = {
    "ListingLog": "Listing",
    "SearchLog": "Search",
    "CurationLog": "Curation",
}

# Labels for the two usage reports.
BASIC_USAGE_LABELS = {
    MARKET_LISTING: "Market Listing",
    MARKET_RANK_LISTING: "Market Listing",
    MARKET_FRANCHISE_LISTING: "Market Listing",
    MARKET_SEARCH: "Market Search",
    COURIER_LISTING: "Courier Listing",
    COURIER_SEARCH: "Courier Search",
}
USAGE_LABELS = {**BASIC_USAGE_LABELS, MARKET_CURATION: "Market Curation"}

# Labels for the request-type trend reports.
MARKET_TREND_LABELS = {
    MARKET_LISTING: "Market listing",
    MARKET_RANK_LISTING: "Top-shop ranking",
    MARKET_SEARCH: "Market search",
    MARKET_FRANCHISE_LISTING: "Franchise",
}
COURIER_TREND_LABELS = {
    COURIER_LISTING: "Courier listing",
    COURIER_SEARCH: "Courier search",
}

# Section headings for the daily load message.
USAGE_HEADING = "[App Request]"
RPS_HEADING = "[Max(RPS)]"
RPM_HEADING = "[Max(RPM)]"

# Korean column headers for the audits, exports and demand reports used by support staff.
SUPPORT_HEADINGS = {
    "line_no": "번호",
    "shop_no": "업소번호",
    "shop_nm": "업소명",
    "shop_region": "업소지역",
    "franchise_no": "프렌차이즈번호",
    "local_ts": "요청시간",
    "page": "요청페이지",
    "shown": "노출여부",
    "rank": "순위",
    "category_cd": "카테고리ID",
    "category_nm": "카테고리명",
    "shop_category_cd": "업소_카테고리ID",
    "shop_category_nm": "업소_카테고리명",
    "request_category_cd": "요청카테고리ID",
    "province_cd": "대지역코드",
    "province_nm": "대지역명",
    "district_cd": "중지역코드",
    "district_nm": "중지역명",
    "neighborhood_cd": "소지역코드",
    "neighborhood_nm": "소지역명",
    "user_region": "사용자_위치",
    "detail": "노출업소상세정보",
    "results": "노출업소전체",
    "ad_kind": "광고종류",
    "ads_in_service": "진행중인광고",
    "shop_score": "업소점수",
    "temporary_close_date": "임시휴무기간",
    "close_date": "휴무기간",
    "use_quick_pay": "간편결제여부",
    "blocked": "차단여부",
    "shop_opened": "영업여부",
    "log_dt": "날짜",
    "label": "요청 타입",
    "requests": "일일요청건수",
}

# Existing spreadsheets use their own column headers. Unmapped columns keep their names.
_TYPE_SHEET_HEADINGS = {"label": "요청 타입", "requests": "1일 요청량"}
_CATEGORY_SHEET_HEADINGS = {"category_nm": "카테고리명", "requests": "일이용건수"}
_DISTRICT_SHEET_HEADINGS = {"district_nm": "중지역명", "requests": "일일요청건수"}
SHEET_HEADINGS = {
    "exposure_detail": {
        "rank": "순위",
        "shop_no": "업소번호",
        "shop_nm": "업소명",
        "shop_category_cd": "업소_카테고리ID",
        "shop_category_nm": "업소_카테고리명",
        "request_category_cd": "요청카테고리ID",
        "local_ts": "요청시간",
        "neighborhood_cd": "요청소지역코드",
        "neighborhood_nm": "요청소지역명",
        "page": "요청페이지",
        "ad_kind": "adKind",
        "ads_in_service": "shopAdsInService",
        "shop_score": "shopScore",
        "temporary_close_date": "temporaryCloseDate",
        "close_date": "closeDate",
        "use_quick_pay": "useQuickPay",
        "blocked": "blocked",
        "shop_opened": "shopOpened",
    },
    "trend_type_market": _TYPE_SHEET_HEADINGS,
    "trend_type_courier": _TYPE_SHEET_HEADINGS,
    "trend_category": _CATEGORY_SHEET_HEADINGS,
    "trend_category_in_province": _CATEGORY_SHEET_HEADINGS,
    "trend_province": {"province_nm": "대지역명", "requests": "CNT"},
    "snapshot_province": {"province_nm": "대지역명", "requests": "일일요청건수"},
    "trend_district": _DISTRICT_SHEET_HEADINGS,
    "snapshot_district": _DISTRICT_SHEET_HEADINGS,
}
